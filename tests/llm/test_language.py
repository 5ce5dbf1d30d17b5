"""Language models: code lengths against a plain reading of the method, and held-out accuracy."""

import math
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest

from carelake.llm import jobs, language

SCHEMA = "doc_id long, text string, lang string, lang_pred string, score int"


def plain_bits(training, text):
    """Code length of ``text`` with every context of up to three bytes, counted in a dictionary."""
    follow = defaultdict(Counter)
    seen = set(training)
    padded = b"\0" * 3 + training
    for i in range(3, len(padded)):
        for order in range(4):
            follow[padded[i - order : i]][padded[i]] += 1

    def probability(context, byte):
        counts = follow[context]
        total, kinds = sum(counts.values()), len(counts)
        if counts[byte]:
            return counts[byte] / (total + kinds)
        escape = kinds / (total + kinds) if total else 1
        return escape * (probability(context[1:], byte) if context else 1 / 256)

    padded = b"\0" * 3 + text
    assert set(text) <= seen
    return -sum(math.log2(probability(padded[i - 3 : i], padded[i])) for i in range(3, len(padded)))


def test_code_lengths_equal_a_plain_reading(spark, monkeypatch):
    monkeypatch.setattr(language, "PIECE", 11)
    training = "the cat sat on the mat; the rat ate the oat"
    docs = spark.createDataFrame([("xx", training)], "lang string, text string")
    model = language.build_model(language.count_grams(docs))
    for text in (b"the cat ate", b"tttt eee mat on the rat; a cat", b"s"):
        assert model.code_lengths([text])[0, 0] == pytest.approx(plain_bits(training.encode(), text), rel=1e-5)


def test_rare_and_many_contexts_count_in_full(spark):
    dice = random.Random(6)
    training = "".join(dice.choices("abcdefghijklmnopqrstuvwxyz \u00e9\u4e2d", k=30_000))
    other = "zebra " * 50
    docs = spark.createDataFrame([("xx", training), ("yy", other)], "lang string, text string")
    model = language.build_model(language.count_grams(docs))
    assert len(model.levels[0].contexts.codes) > 8192
    text = training[500:600].encode()
    assert model.code_lengths([text])[0, 0] == pytest.approx(plain_bits(training.encode(), text), rel=1e-5)
    assert model.code_lengths([b"zebra bra"])[0, 1] == pytest.approx(plain_bits(other.encode(), b"zebra bra"), rel=1e-5)
    assert model.code_lengths([b"!"])[0, 1] > 8  # a byte that no language has seen


def test_held_out_accuracy(spark, sf001):
    found = jobs.document_languages(spark, sf001).toPandas()
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").toPandas()
    both = pd.merge(found, truth, on="doc_id")
    assert len(both) == len(truth)
    judged = both[both["held_out"]]
    assert (judged["lang"] == judged["lang_pred"]).mean() > 0.97


def test_odd_rows(spark):
    rows = [(1, "der die das und", "de", "x", 1), (2, "the and of with", "en", "x", 1), (3, "the", None, None, None)]
    rows += [(None, None, "en", None, 3), (4, "", "de", None, 3), (5, "12 + 3!", "de", None, 3), (5, "12 + 3!", "de", None, 3)]
    rows += [(6, "the and of " * 100_000, "en", None, 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.train(docs)
    found = [(r.doc_id, r.lang_pred) for r in language.identify_languages(docs, model).collect()]
    assert sorted(found, key=str) == [
        (1, "de"), (2, "en"), (3, "en"), (4, "und"), (5, "und"), (5, "und"), (6, "en"), (None, "und")
    ]
    kept = language.drop_unidentified(docs, model)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 6]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None, None, None)], SCHEMA)
    model = language.train(docs)
    assert [r.lang_pred for r in language.identify_languages(docs, model).collect()] == ["und"]
    assert language.identify_languages(docs.limit(0), model).count() == 0
    assert language.drop_unidentified(docs, model).count() == 1
