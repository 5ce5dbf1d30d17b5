"""Shared pieces: durable intermediate tables, stable row selection and vector columns."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.tables import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder in the shared checkpoint area that nothing has used yet."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint area and read it back.

    The written files cut the lineage, survive lost executors and are never
    overwritten, so every later read sees the same rows.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucket_of(column: str, buckets: int):
    """``crc32`` of the column's value as text, modulo ``buckets`` (null counts as 0)."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(0)) % buckets


def keep_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in the one-column table ``ids``.

    Rows that repeat a ``doc_id`` are one document, of which the row with the lowest
    text stays, and of equal texts the lowest row as JSON.
    Rows without a ``doc_id`` are told apart by their text only: one row of each
    text stays, whatever ``ids`` holds.
    """
    rows = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("__rows"))
    wanted = ids.toDF("__id").distinct().join(rows.toDF("__id", "__rows"), "__id")
    found = docs.join(wanted, docs["doc_id"] == wanted["__id"]).drop("__id")
    single = found.where("__rows = 1").drop("__rows")
    row = F.struct(*docs.columns)
    lowest = found.where("__rows > 1").groupBy("doc_id").agg(F.min_by(row, F.struct("text", F.to_json(row))).alias("__row"))
    repeated = lowest.select("__row.*")
    unnamed = docs.where(F.col("doc_id").isNull()).dropDuplicates(["text"])
    return single.unionByName(repeated).unionByName(unnamed)
