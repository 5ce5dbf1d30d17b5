"""Clinical-note jobs: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds ``clinical_notes`` and, for the classifier, ``note_labels``.
Note features are written as Parquet and exported as CSV twice, with and
without the note text, for review tools and spreadsheets.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import ckd_model, notes
from carelake.session import configure
from carelake.sources.csv import read_notes_csv, write_csv
from carelake.sources.tables import location_for, read_table, write_parquet


def clinical_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "clinical_notes")


def notes_location(spark: SparkSession, base_dir: str) -> str:
    return location_for(spark, "clinical_notes", base_dir)


def clean_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    return notes.clean_notes(clinical_notes(spark, base_dir), notes.default_stop_words())


def note_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Affirmed and negated mentions of kidney-disease terms and symptoms per note."""
    return notes.note_findings(clinical_notes(spark, base_dir))


def note_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the features (Parquet, plus CSV with and without text) and return them."""
    root = notes_location(spark, base_dir)
    with_text = write_parquet(
        notes.note_features(clinical_notes(spark, base_dir), notes.default_stop_words(), keep_text=True),
        f"{root}/note_features_with_text",
    )
    write_csv(with_text, f"{root}/export/note_features_with_text")
    without_text = with_text.drop("note_text")
    write_csv(without_text, f"{root}/export/note_features")
    return without_text


def note_features_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Note features of notes delivered as CSV (header, quoted multi-line text)."""
    configure(spark)
    return notes.note_features(read_notes_csv(spark, csv_path), notes.default_stop_words())


def note_model_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weights; the notes are split into terms once, into a table that both passes read."""
    raw = clinical_notes(spark, base_dir)
    terms = write_parquet(notes.note_terms(raw), f"{notes_location(spark, base_dir)}/note_terms")
    return notes.term_weights(terms, raw.select("note_id").distinct().count())


def note_stage_by_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest known CKD stage per patient."""
    features = notes.note_features(clinical_notes(spark, base_dir), notes.default_stop_words())
    return notes.latest_stages(features, read_table(spark, base_dir, "note_dates"))


def ckd_classifier(
    spark: SparkSession, base_dir: str, settings: ckd_model.ForestSettings = ckd_model.ForestSettings()
) -> DataFrame:
    """Fit on labelled notes outside the held-out fifth, save, reload and score every note.

    The held-out balanced accuracy is written beside the model as ``metrics``.
    """
    root = notes_location(spark, base_dir)
    raw = clinical_notes(spark, base_dir)
    labels = read_table(spark, base_dir, "note_labels")
    inputs = write_parquet(ckd_model.model_inputs(raw, notes.default_stop_words()), f"{root}/model_inputs")
    rows = ckd_model.labelled(inputs, labels)
    train = ckd_model.with_class_weights(rows.where(~F.col("held_out")))
    model_path = f"{root}/ckd_model/{uuid.uuid4().hex}"
    ckd_model.ckd_pipeline(inputs, settings).fit(train).save(model_path)
    scored = write_parquet(ckd_model.scores(PipelineModel.load(model_path), inputs), f"{root}/ckd_scores")
    held_out = rows.where(F.col("held_out")).select("note_id")
    write_parquet(ckd_model.balanced_accuracy(scored.join(held_out, "note_id"), labels), f"{root}/ckd_metrics")
    return scored


# Forests to choose from when the classifier is judged.
CANDIDATES = (ckd_model.ForestSettings(), ckd_model.ForestSettings(max_depth=6))


def ckd_cross_validation(
    spark: SparkSession, base_dir: str, candidates: tuple[ckd_model.ForestSettings, ...] = CANDIDATES
) -> DataFrame:
    """A calibrated probability for every labelled note from a model that never saw its patient.

    Forests are fitted on three folds at a time.  Of the other two, each chooses among the
    forests for the other one and calibrates the best one's probabilities, so that most
    forests serve two folds.  All forests of three folds read features written once.  A
    report per fold is written beside the result as ``ckd_validation_report``.
    """
    root = notes_location(spark, base_dir)
    raw = clinical_notes(spark, base_dir)
    patients = raw.dropDuplicates(["note_id"]).select("note_id", ckd_model.fold_of(F.col("patient_uuid"), F.col("note_id")).alias("fold"))
    labels = read_table(spark, base_dir, "note_labels").select("note_id", F.col("ckd").cast("double").alias("label"))
    inputs = ckd_model.model_inputs(raw, notes.default_stop_words()).join(patients, "note_id").join(labels, "note_id", "left")
    inputs = write_parquet(inputs, f"{root}/validation_inputs")
    rows, found = inputs.where("label is not null"), []
    counts = {r.fold: r for r in rows.groupBy("fold").agg(F.count("label").alias("notes"), F.sum("label").alias("true")).collect()}
    for first in range(0, ckd_model.FOLDS, 2):
        pair = first, (first + 1) % ckd_model.FOLDS
        turns = [(held, judge) for held, judge in (pair, pair[::-1])[: ckd_model.FOLDS - first] if held in counts and len(counts) > 1]
        if not turns:
            continue
        seen, features = ~F.col("fold").isin(*pair), {}
        for slots in {settings.term_slots for settings in candidates}:
            model = ckd_model.features_pipeline(inputs.where(seen), slots).fit(rows.where(seen))
            features[slots] = write_parquet(model.transform(rows).select("note_id", "fold", "label", "features"), f"{root}/validation_features")
        scored = []
        for settings in candidates:
            given = features[settings.term_slots]
            model = ckd_model.forest(settings).fit(ckd_model.with_class_weights(given.where(seen)))
            scored.append(write_parquet(ckd_model.scores(model, given.where(~seen), "fold", "label"), f"{root}/validation_scores"))
        for held, judge in turns:
            best = max(scored, key=lambda s: ckd_model.separation(s.where(F.col("fold") == judge)))
            share = sum(r.true for fold, r in counts.items() if fold != held) / sum(r.notes for fold, r in counts.items() if fold != held)
            fitted = ckd_model.calibrated(best.where(F.col("fold") == held), best.where(F.col("fold") == judge))
            found.append(
                fitted.select(
                    "note_id", F.lit(held).alias("fold"), (F.col("label") == 1).alias("ckd"), "probability", (F.col("probability") >= share).alias("predicted")
                )
            )
    result = write_parquet(reduce(DataFrame.unionByName, found), f"{root}/ckd_validation")
    write_parquet(ckd_model.cross_validation_report(result), f"{root}/ckd_validation_report")
    return result
