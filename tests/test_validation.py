"""Cross-validation of the kidney-disease classifier: patients stay together, and settings see no held-out note."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.operators import ckd_model
from carelake.plans import notes

SMALL = (ckd_model.ForestSettings(num_trees=8), ckd_model.ForestSettings(num_trees=8, max_depth=5))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_labelled_note_is_judged_once(spark, data_root, folder):
    base = str(data_root / folder)
    found = notes.ckd_cross_validation(spark, base, SMALL)
    labels = spark.read.parquet(f"{base}/note_labels.parquet")
    raw = spark.read.parquet(f"{base}/clinical_notes.parquet")
    expected = {r.note_id: r.ckd for r in labels.join(raw.select("note_id").distinct(), "note_id").collect()}
    rows = found.collect()
    assert {r.note_id: r.ckd for r in rows} == expected and len(rows) == len(expected)
    assert all(0 <= r.probability <= 1 and 0 <= r.fold < 5 for r in rows)
    shared = found.join(raw.where("patient_uuid is not null").select("note_id", "patient_uuid").distinct(), "note_id")
    assert shared.groupBy("patient_uuid").agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0
    for fold in {r.fold for r in rows}:
        rest = [r.ckd for r in rows if r.fold != fold]
        assert all(r.predicted == (r.probability >= sum(rest) / len(rest)) for r in rows if r.fold == fold)


def test_report_of_made_up_probabilities(spark):
    rows = [(0, 0.95, True, True), (0, 0.85, True, False), (0, 0.05, False, False), (1, 0.05, False, True), (1, 1.0, True, True)]
    found = spark.createDataFrame(rows, "fold int, probability double, ckd boolean, predicted boolean")
    report = {r.fold: (r.notes, round(r.balanced_accuracy, 4), round(r.calibration_error, 4)) for r in ckd_model.cross_validation_report(found).collect()}
    assert report == {0: (3, 0.75, 0.0833), 1: (2, 0.5, 0.025), None: (5, 0.5833, 0.06)}


def test_forests_get_only_features_that_vary(spark):
    # Made-up notes; "stable" is in all of them.
    texts = ["stable ckd", "stable", "stable edema edema", "stable ckd edema"] * 5
    rows = [(i, text.split(), float(i % 7), None if i % 3 else 1.5, float("ckd" in text), 1.0) for i, text in enumerate(texts)]
    inputs = spark.createDataFrame(rows, "note_id long, tokens array<string>, egfr double, creatinine double, label double, weight double")
    model = ckd_model.ckd_pipeline(inputs, SMALL[0]).fit(inputs)
    assert model.stages[-1].numFeatures == 4  # ckd, edema and the lab values
    assert all((r.probability > 0.5) == bool(rows[r.note_id][4]) for r in ckd_model.scores(model, inputs).collect())
    alike = inputs.withColumn("tokens", F.array(F.lit("stable")))
    assert ckd_model.ckd_pipeline(alike, SMALL[0]).fit(alike).stages[-1].numFeatures == 2


def test_a_forest_judges_two_folds(spark, data_root, monkeypatch):
    fitted, forest = [], ckd_model.forest
    monkeypatch.setattr(ckd_model, "forest", lambda settings: fitted.append(settings) or forest(settings))
    folds = {r.fold for r in notes.ckd_cross_validation(spark, str(data_root / "odd"), SMALL).select("fold").distinct().collect()}
    assert folds == set(range(ckd_model.FOLDS)) and len(fitted) == 3 * len(SMALL)
