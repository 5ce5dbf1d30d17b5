"""Vector searches against comparing all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from carelake.llm import inner_products, vector_tree

ROWS = "vec_id long, embedding array<float>"
NAN, INFINITY = float("nan"), float("inf")


def _rows(count: int) -> list[tuple]:
    dice = np.random.default_rng(5)
    centres = dice.normal(size=(8, 12))
    vectors = (centres[dice.integers(0, 8, count)] + 0.4 * dice.normal(size=(count, 12))).astype("float32")
    vectors[count // 2 : count // 2 + 60] = vectors[0]  # a group of copies, larger than any answer
    return [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]


ODD = [(10_000, None), (10_020, []), (10_040, [0.0] * 12), (10_060, [NAN] + [1.0] * 11), (10_080, [INFINITY] * 12), (10_100, [None] + [1.0] * 11), (None, [1.0] * 12)]


def _best(rows, every, top, score):
    found = {}
    for q, asked in rows:
        if q % every == 0:
            scored = sorted((-score(asked, v), i) for i, v in rows if i != q)
            found[q] = [(i, -s) for s, i in scored[:top]]
    return found


def _listed(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_largest_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK_VECTORS", 100)  # several blocks and rounds
    rows = _rows(900)
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    zeros = (10_040, [0] * 12)  # a vector of zeros takes part in inner products
    expected = _best([*whole, zeros], 20, 20, lambda a, b: sum(x * y for x, y in zip(a, b, strict=True)))
    df = spark.createDataFrame(rows + ODD, ROWS).selectExpr("*", "'clash' as query", "1 as score")
    assert _listed(inner_products.largest_products(df, 20, 20)) == expected


def test_nearest_vectors_reach_the_wanted_recall(spark):
    rows = _rows(3000)
    norms = {i: np.asarray(v, float) / np.linalg.norm(np.asarray(v, float)) for i, v in rows}
    matrix = np.stack(list(norms.values()))
    got = _listed(vector_tree.nearest_vectors(spark.createDataFrame(rows + ODD, ROWS), 50, 5))
    assert set(got) == {i for i, _ in rows if i % 50 == 0}
    hits = 0
    for q, found in got.items():
        cosines = matrix @ norms[q]
        cosines[q] = -2
        assert len(found) == 5
        assert all(abs(cosines[i] - s) < 1e-9 for i, s in found)
        hits += sum(s >= np.sort(cosines)[-5] - 1e-9 for _, s in found)
    assert hits >= 0.9 * 5 * len(got)


@pytest.mark.parametrize("search", [inner_products.largest_products, vector_tree.nearest_vectors])
def test_few_or_no_vectors(spark, search):
    assert search(spark.createDataFrame([], ROWS), 50, 5).count() == 0
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5])], ROWS)
    assert [i for i, _ in _listed(search(few, 50, 5))[0]] == [1, 2]
