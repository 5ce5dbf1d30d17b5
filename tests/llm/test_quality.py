"""Quality model: optimality of the fitted weights, held-out accuracy and odd rows."""

import numpy as np
import pandas as pd

from carelake.llm import jobs, quality

SCHEMA = "doc_id long, text string, quality int, score string"


def test_weights_meet_the_optimality_conditions():
    """With hinge loss, primal and dual objective agree at the optimum."""
    dice = np.random.default_rng(2)
    texts = [np.unique(dice.integers(0, 60, 12)).astype(np.int32) for _ in range(80)]
    good = np.array([(t < 20).sum() + dice.normal() > 4 for t in texts])
    ratio = quality.log_count_ratio(texts, good)
    scaled = quality.hinge_weights(texts, good, rounds=2000)
    with np.errstate(invalid="ignore", divide="ignore"):
        weights = np.where(ratio != 0, scaled / ratio, 0)
    margins = np.array([quality._margin(scaled, t) for t in texts]) * np.where(good, 1, -1)
    best = weights @ weights / 2 + np.maximum(0, 1 - margins).sum()
    for step in dice.normal(size=(200, len(weights))) * 0.01:
        step[60:] = 0
        moved = np.array([quality._margin((weights + step) * ratio, t) for t in texts]) * np.where(good, 1, -1)
        assert (weights + step) @ (weights + step) / 2 + np.maximum(0, 1 - moved).sum() >= best - 1e-2


def test_features_do_not_depend_on_pieces(monkeypatch):
    text = "One TWO two two three!!! 44 é " * 50
    whole = quality.text_features(text)
    monkeypatch.setattr(quality, "PIECE_WORDS", 7)
    assert np.array_equal(whole, quality.text_features(text))
    assert len(quality.text_features(None)) == len(quality.text_features(" \n")) == 0


def test_held_out_accuracy(spark, sf001):
    scored = jobs.document_quality(spark, sf001).toPandas()
    both = pd.merge(scored, spark.read.parquet(f"{sf001}/labels.parquet").toPandas(), on="doc_id")
    judged = both[both["held_out"]]
    assert scored["score"].between(0, 1).all() and len(judged) > 30
    assert (judged["predicted"] == judged["quality"]).mean() > 0.9


def test_odd_rows(spark):
    rows = [(i, "plain words here", 1, "x") for i in range(5)] + [(i, "BAD!! BAD!! BAD!!", 0, None) for i in range(5, 10)]
    rows += [(None, None, 1, None), (10, None, None, None), (11, "", 1, "x"), (11, "", 1, "x"), (12, "w " * 300_000, 7, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    scores = quality.score_quality(docs, quality.train(docs.select("doc_id", "text", "score"), docs)).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    by_id = {r.doc_id: r.score for r in scores}
    assert by_id[0] > by_id[9]
    nothing = quality.train(docs, docs.limit(0))
    assert {r.score for r in quality.score_quality(docs, nothing).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), nothing).count() == 0
