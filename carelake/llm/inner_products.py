"""Exact largest inner products over vectors sorted by length.

The longest vectors are searched first and give every query a score to beat.  The
others follow in blocks of descending length, more in each round.  A query visits
only the blocks whose longest vector could still reach its score.  Inside a block, the vectors are
rotated to their principal axes, so that the first few components carry most of a
product; what the others can add at most follows from the Cauchy-Schwarz
inequality, and only pairs that can still reach the score are multiplied in full.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import stored
from carelake.llm.vectors import (
    answers,
    asked_vectors,
    best_rows,
    clean_vectors,
    distinct_vectors,
    improved,
    matrix,
    nothing_found,
    sample_vectors,
    with_least,
)

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
MOST_BLOCKS = 1 << 16  # so many block lengths are listed on the driver; blocks grow beyond
STEP = 1024  # vectors compared at once
WIDENING = 8  # each round of blocks reaches so many times further than the one before
ROTATION_SAMPLE = 10_000
FOUND = "query long, ids array<long>, score double"


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthonormal columns, the direction with the largest products first."""
    return np.linalg.svd(sample.T @ sample)[0] if len(sample) else np.zeros((sample.shape[1], 0))


def search_block(queries: pd.DataFrame, block: pd.DataFrame, axes: np.ndarray, most: int) -> list[tuple[int, int, float]]:
    """``(query row, block row, product)`` of the pairs that can be among a query's ``most`` best."""
    block_vectors, asked = matrix(block["vector"]), matrix(queries["vector"])
    lengths, needs = np.linalg.norm(block_vectors, axis=1), np.linalg.norm(asked, axis=1)
    order = np.argsort(-lengths, kind="stable")
    head = max(1, axes.shape[1] // 4)
    turned, asked_turned = block_vectors @ axes[:, :head], asked @ axes[:, :head]
    rest = np.sqrt(np.maximum(lengths**2 - (turned**2).sum(axis=1), 0))
    asked_rest = np.sqrt(np.maximum(needs**2 - (asked_turned**2).sum(axis=1), 0))
    beat = queries["least"].to_numpy(np.float64, na_value=-np.inf, copy=True)
    best = np.full((len(asked), most), -np.inf)
    found = []
    for start in range(0, len(order), STEP):
        part = order[start : start + STEP]
        slack = 1e-9 * (1 + needs * lengths[part[0]])  # rounding of the bounds, not of the products
        alive = np.flatnonzero(needs * lengths[part[0]] + slack >= beat)
        if not len(alive):
            break
        bound = asked_turned[alive] @ turned[part].T + asked_rest[alive, None] * rest[part] + slack[alive, None]
        hopeful = bound >= beat[alive, None]
        some = np.flatnonzero(hopeful.any(axis=1))
        if not len(some):
            continue
        rows = alive[some]
        products = np.where(hopeful[some], asked[rows] @ block_vectors[part].T, -np.inf)
        products[products < beat[rows, None]] = -np.inf
        i, j = best_rows(products, most)
        found += zip(rows[i].tolist(), part[j].tolist(), products[i, j].tolist(), strict=True)
        both = np.concatenate([best[rows], products], axis=1)
        best[rows] = np.partition(both, both.shape[1] - most, axis=1)[:, -most:]
        beat[rows] = np.maximum(beat[rows], best[rows].min(axis=1))
    return [f for f in found if f[2] >= beat[f[0]]]


def _searcher(axes: np.ndarray, most: int) -> Callable:
    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(block):
            return pd.DataFrame({"query": [], "ids": [], "score": []})
        found = search_block(queries, block, axes, most)
        names, ids = queries["query"].to_numpy(), block["ids"].to_list()
        return pd.DataFrame([(names[i], ids[j], s) for i, j, s in found], columns=["query", "ids", "score"])

    return search


def largest_products(rows: DataFrame, every: int, top: int, scale: float = 64.0) -> DataFrame:
    """The ``top`` largest integer inner products of each query with all other rows.

    ``rows`` has ``vec_id`` and ``embedding``, whose components x count as
    ``floor(scale * x)``.  Queries are the rows whose id is divisible by ``every``.
    Returns ``query_id, rank, vec_id, score``, ties to the smaller id; with fewer
    candidates, all of them.  Scores are exact up to 2**53.  Which rows can be
    compared is told in ``vectors.clean_vectors``; other columns are ignored, and
    an empty table gives an empty result.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = clean_vectors(rows.where(finite), whole, "integer-vectors")
    most = top + 1  # a query's own row is among its best
    distinct = distinct_vectors(vectors, most)
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    measured = stored(distinct.withColumn("length", F.sqrt(length)), "measured-vectors")
    count = measured.count()
    blocks = min(MOST_BLOCKS, -(-count // BLOCK_VECTORS) or 1)
    ranged = measured.repartitionByRange(blocks, F.desc("length"), "first_id")
    ranged = stored(ranged.withColumn("block", F.spark_partition_id()), "sorted-vectors")
    longest = [(r.block, r.longest) for r in ranged.groupBy("block").agg(F.max("length").alias("longest")).orderBy("block").collect()]
    asked = stored(asked_vectors(vectors, every), "queries")
    groups = -(-asked.count() // BLOCK_QUERIES) or 1
    queries = asked.withColumn("part", F.pmod(F.xxhash64("query"), F.lit(groups)))
    axes = principal_axes(sample_vectors(measured, ROTATION_SAMPLE, count))
    search = _searcher(axes, most)

    def visit(asking: DataFrame, held: DataFrame) -> DataFrame:
        parted = held.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).select("block", "part", "ids", "vector")
        grouped = asking.select("block", F.col("part").cast("int").alias("part"), "query", "vector", "least").groupBy("block", "part")
        return grouped.cogroup(parted.groupBy("block", "part")).applyInPandas(search, FOUND)

    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    queries = queries.withColumn("size", size)
    best, start, stop = nothing_found(rows.sparkSession), 0, 1
    while start < len(longest):
        numbers, lengths = (F.lit(np.array(c)) for c in zip(*longest[start:stop], strict=True))
        most_possible = F.col("size") * F.element_at(lengths, F.col("at"))
        each = with_least(queries, best, most).withColumn("at", F.explode(F.sequence(F.lit(1), F.size(numbers))))
        reachable = each.where(F.col("least").isNull() | (most_possible * (1 + 1e-9) + 1e-9 >= F.col("least")))
        now = ranged.where((F.col("block") >= longest[start][0]) & (F.col("block") <= longest[min(stop, len(longest)) - 1][0]))
        found = visit(reachable.withColumn("block", F.element_at(numbers, F.col("at")).cast("int")), now)
        best = stored(improved(best, found, most), "best-products")
        start, stop = stop, stop * WIDENING
    return answers(vectors, asked, best, every, top).withColumn("score", F.col("score").cast("long"))
