"""Shared pieces of vector search: clean vectors, distinct ones, samples and merged results.

Equal vectors are searched once.  A vector that many rows have is one row with the
smallest of their ids, and every row that asks with it reads the same answer, so
groups of copies cost no more than single rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.common import stored


def clean_vectors(rows: DataFrame, vector: Column, name: str) -> DataFrame:
    """``vec_id, vector`` of the rows that can be compared, as doubles.

    Rows without an id and vectors that are null, empty or hold null or non-finite
    components are left out, and so are vectors of another length than most.  Of
    the rows that repeat an id, the smallest vector counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.cast("array<double>").alias("vector"))
    usable = given.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    single = stored(usable.groupBy("vec_id").agg(F.min("vector").alias("vector")), name)
    lengths = single.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return single.where(F.size("vector") == (lengths.n if lengths else 0))


def distinct_vectors(rows: DataFrame, ids: int) -> DataFrame:
    """One row per distinct ``vector`` with its ``ids`` smallest ids and the first of them."""
    order = Window.partitionBy("vector").orderBy("vec_id")
    few = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= ids)
    found = few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    return found.select(F.col("ids")[0].alias("first_id"), "ids", "vector")


def asked_vectors(rows: DataFrame, every: int) -> DataFrame:
    """The distinct vectors of the rows whose id is divisible by ``every``, named by their first id."""
    return rows.where(F.col("vec_id") % every == 0).groupBy("vector").agg(F.min("vec_id").alias("query"))


def sample_vectors(vectors: DataFrame, size: int, count: int) -> np.ndarray:
    """About ``size`` of ``count`` vectors as a matrix, chosen by a hash of ``first_id``."""
    share = F.pmod(F.xxhash64("first_id", F.lit(7)), F.lit(1 << 30)) < int(min(1.0, size / max(count, 1)) * (1 << 30))
    found = vectors.where(share).select("first_id", "vector").toPandas().sort_values("first_id")
    return matrix(found["vector"])


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors of a column as the rows of a matrix of doubles."""
    return np.stack(vectors.to_list()).astype(np.float64) if len(vectors) else np.zeros((0, 0))


def best_rows(scores: np.ndarray, most: int, slack: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the entries among the ``most`` largest of their row, ties included.

    Entries of minus infinity are left out.
    """
    if scores.shape[1] > most:
        least = np.partition(scores, scores.shape[1] - most, axis=1)[:, scores.shape[1] - most]
    else:
        least = np.full(len(scores), -np.inf)
    return np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))


def merged(found: DataFrame, most: int) -> DataFrame:
    """``query, best``: the ``most`` best of ``found(query, ids, score)``, ties to smaller ids."""
    each = found.select("query", F.explode("ids").alias("vec_id"), "score")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    kept = each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return kept.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("best"))


def nothing_found(spark: SparkSession) -> DataFrame:
    """The result of ``merged`` before the first round of a search."""
    return spark.createDataFrame([], "query long, best array<struct<rank: int, vec_id: long, score: double>>")


def with_least(queries: DataFrame, best: DataFrame, most: int) -> DataFrame:
    """``queries`` with the score ``least`` that a new row must reach; null while there are too few."""
    least = F.when(F.size("best") == most, F.element_at("best", -1)["score"])
    return queries.join(best.select("query", least.alias("least")), "query", "left")


def improved(best: DataFrame, found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best of earlier rounds and of ``found(query, ids, score)``."""
    before = best.select("query", F.explode("best").alias("b")).select("query", F.array("b.vec_id").alias("ids"), "b.score")
    return merged(found.unionByName(before), most)


def answers(rows: DataFrame, asked: DataFrame, best: DataFrame, every: int, top: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of every asking row, itself left out."""
    asking = rows.where(F.col("vec_id") % every == 0).join(asked, "vector").select(F.col("vec_id").alias("query_id"), "query")
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, top)
    listed = asking.join(best, "query").select("query_id", F.posexplode(others).alias("at", "b"))
    return listed.select("query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", "b.score")
