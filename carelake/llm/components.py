"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources.tables import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it can reach.

    Alternates large-star and small-star steps, which turn each component into
    a star around its smallest node in a logarithmic number of rounds.  Every
    round aggregates before it shuffles and is checkpointed to shared storage.
    Self-loops and repeated edges are allowed; an empty table gives an empty
    result.  Returns ``node, root``; nodes that are in no edge are not listed.
    """
    checkpoint_root(edges.sparkSession)
    pairs = _directed(edges.select("a", "b")).checkpoint()
    before = None
    while True:
        pairs = _small_star(_large_star(pairs)).checkpoint()
        state = tuple(
            pairs.agg(
                F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("b", "a"))
            ).first()
        )
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _directed(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
    moved = both.where("b > a").join(smallest, F.col("a") == F.col("u"))
    return _directed(moved.select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), "m")
    moved = pairs.join(smallest, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _directed(moved.unionByName(smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))))
