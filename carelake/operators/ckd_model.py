"""A class-balanced random forest that predicts chronic kidney disease from notes.

Features per note are its TF-IDF term weights (as in ``notes.note_model_features``,
every term counting) plus the extracted eGFR and creatinine values.  The whole
feature path is an MLlib pipeline, so fitting and scoring are distributed and the
fitted pipeline is saved and reloaded as one object:

* ``HashingTF`` counts terms in ``term_slots`` slots, so no vocabulary is gathered;
  two terms may share a slot, and more slots make that rarer;
* ``IDF``, fitted on all notes, weighs the counts;
* ``Imputer`` fills missing lab values with the training mean;
* ``StandardScaler`` standardises by training statistics; terms are only scaled, which
  keeps them sparse, as trees do not mind where a feature's zero lies;
* ``VarianceThresholdSelector`` drops the slots that are the same in all training notes: they
  can't split a tree, but a forest counts every feature it is given for every note;
* ``RandomForestClassifier`` is fitted with per-example weights
  n / (2 x class count), so both classes weigh the same.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IDF, HashingTF, Imputer, StandardScaler, VarianceThresholdSelector, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators import notes as note_ops

HELD_OUT_MODULUS = 5
FOLDS = 5
CALIBRATION_RANGES = 10


@dataclass(frozen=True)
class ForestSettings:
    term_slots: int = 1 << 12
    num_trees: int = 100
    max_depth: int = 3
    features_per_split: str = "onethird"
    seed: int = 42


def model_inputs(notes: DataFrame, stop_words: list[str]) -> DataFrame:
    """One row per distinct note: ``note_id, tokens, egfr, creatinine`` (labs as doubles)."""
    feats = note_ops.note_features(notes, stop_words, keep_text=True)
    return feats.select(
        "note_id",
        note_ops.tokens(F.col("note_text")).alias("tokens"),
        F.col("egfr").cast("double").alias("egfr"),
        F.col("creatinine").cast("double").alias("creatinine"),
    )


def labelled(inputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inputs joined to their labels, with a held-out flag (note_id % 5 == 0)."""
    lab = labels.select("note_id", F.col("ckd").cast("double").alias("label"))
    return inputs.join(lab, "note_id").withColumn(
        "held_out", (F.col("note_id") % HELD_OUT_MODULUS) == F.lit(0)
    )


def with_class_weights(train: DataFrame) -> DataFrame:
    """Add ``weight`` = n / (2 x count of the row's class)."""
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    weight = F.lit(None).cast("double")
    for label, n in counts.items():
        weight = F.when(F.col("label") == F.lit(label), F.lit(total / (2.0 * n))).otherwise(weight)
    return train.withColumn("weight", weight)


def features_pipeline(inputs: DataFrame, term_slots: int) -> Pipeline:
    """The features' pipeline to fit on labelled notes; ``inputs`` are all notes, for the terms' weights."""
    counts = HashingTF(numFeatures=term_slots, inputCol="tokens", outputCol="tf")
    return Pipeline(
        stages=[
            counts,
            IDF(inputCol="tf", outputCol="tfidf").fit(counts.transform(inputs)),
            StandardScaler(inputCol="tfidf", outputCol="scaled_terms"),
            VarianceThresholdSelector(featuresCol="scaled_terms", outputCol="terms"),
            Imputer(inputCols=["egfr", "creatinine"], outputCols=["egfr_filled", "creatinine_filled"], strategy="mean"),
            VectorAssembler(inputCols=["egfr_filled", "creatinine_filled"], outputCol="raw_labs"),
            StandardScaler(withMean=True, inputCol="raw_labs", outputCol="labs"),
            VectorAssembler(inputCols=["terms", "labs"], outputCol="features"),
        ]
    )


def forest(settings: ForestSettings) -> RandomForestClassifier:
    return RandomForestClassifier(
        labelCol="label",
        featuresCol="features",
        weightCol="weight",
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        featureSubsetStrategy=settings.features_per_split,
        seed=settings.seed,
    )


def ckd_pipeline(inputs: DataFrame, settings: ForestSettings) -> Pipeline:
    """Features and forest in one pipeline, to fit on labelled notes."""
    return Pipeline(stages=[features_pipeline(inputs, settings.term_slots), forest(settings)])


def scores(model: Transformer, inputs: DataFrame, *keep: str) -> DataFrame:
    """``note_id, probability, predicted`` for every input note, and its columns ``keep``."""
    scored = model.transform(inputs)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("note_id", p.alias("probability"), (p >= F.lit(0.5)).alias("predicted"), *keep)


def _recall(actual: bool) -> Column:
    """Share of notes of class ``actual`` that were predicted as that class."""
    hit = F.col("predicted") if actual else ~F.col("predicted")
    return F.avg(F.when(F.col("actual") == F.lit(actual), hit.cast("double")))


def balanced_accuracy(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: held-out notes, recall of each class and their mean."""
    rows = scored.join(labels.select("note_id", F.col("ckd").alias("actual")), "note_id")
    return rows.agg(
        F.count(F.lit(1)).alias("notes"),
        _recall(True).alias("recall_true"),
        _recall(False).alias("recall_false"),
    ).withColumn("balanced_accuracy", (F.col("recall_true") + F.col("recall_false")) / 2.0)


def fold_of(patient: Column, note_id: Column) -> Column:
    """Fold of a note, the same for all notes of one patient."""
    return F.pmod(F.xxhash64(F.coalesce(patient, note_id.cast("string"))), F.lit(FOLDS)).cast("int")


def _log_odds(scored: DataFrame) -> DataFrame:
    p = F.least(F.greatest("probability", F.lit(1e-6)), F.lit(1 - 1e-6))
    return VectorAssembler(inputCols=["log_odds"], outputCol="evidence").transform(scored.withColumn("log_odds", F.log(p / (1 - p))))


def calibrated(scored: DataFrame, known: DataFrame) -> DataFrame:
    """``note_id, label, probability`` of ``scored`` with probabilities that fit the labels of ``known``, notes that the model was not fitted on.

    A logistic curve maps the model's log-odds to the chance of a true label.
    """
    curve = LogisticRegression(featuresCol="evidence", labelCol="label", probabilityCol="fitted", rawPredictionCol="raw").fit(_log_odds(known))
    return curve.transform(_log_odds(scored)).select("note_id", "label", vector_to_array("fitted")[1].alias("probability"))


def separation(scored: DataFrame) -> float:
    """Mean recall of both classes when the ``label`` share of notes with the highest probabilities is predicted true."""
    share = scored.agg(F.avg("label")).first()[0]
    cut = scored.approxQuantile("probability", [1 - share], 0.001)[0]
    hit = F.when(F.col("label") == 1, F.col("probability") >= cut).otherwise(F.col("probability") < cut)
    found = scored.groupBy("label").agg(F.avg(hit.cast("double")).alias("recall")).agg(F.avg("recall"))
    return found.first()[0]


def cross_validation_report(result: DataFrame) -> DataFrame:
    """Balanced accuracy and calibration error per fold, and over all notes (``fold`` null).

    The calibration error is the mean gap between probability and share of true labels
    in ``CALIBRATION_RANGES`` ranges of probability, weighted by notes.
    """
    actual = F.col("ckd").cast("double")
    ranged = result.withColumn("range", F.least(F.floor(F.col("probability") * CALIBRATION_RANGES), F.lit(CALIBRATION_RANGES - 1)))
    every = ranged.unionByName(ranged.withColumn("fold", F.lit(None).cast("int")))
    gaps = every.groupBy("fold", "range").agg(
        F.count(F.lit(1)).alias("n"), F.abs(F.avg("probability") - F.avg(actual)).alias("gap"),
        F.count_if("ckd").alias("true"), F.count_if(F.col("ckd") & F.col("predicted")).alias("true_hits"),
        F.count_if(~F.col("ckd") & ~F.col("predicted")).alias("false_hits"),
    )
    recalls = F.sum("true_hits") / F.sum("true") + F.sum("false_hits") / (F.sum("n") - F.sum("true"))
    return gaps.groupBy("fold").agg(
        F.sum("n").alias("notes"),
        (recalls / 2).alias("balanced_accuracy"),
        (F.sum(F.col("n") * F.col("gap")) / F.sum("n")).alias("calibration_error"),
    )
