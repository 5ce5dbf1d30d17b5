"""Bounded, repeatable training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


SHARES = 8


def sample_by_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id`` and ``label`` of at most ``per_class`` documents of each non-null label.

    Documents are taken in the order of a hash of their id, so reruns agree.  Only
    the first rows of each task are shuffled, and a label's rows are ranked in
    ``SHARES`` tasks before one ranks what these leave.  The result has at most
    ``per_class`` rows per label and may be broadcast.
    """
    place = F.xxhash64("doc_id")
    found = rows.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", label, F.pmod(place, F.lit(SHARES)).alias("__share")
    )
    for among in ([label, "__share"], [label]):
        order = Window.partitionBy(*among).orderBy(place, "doc_id")
        found = found.withColumn("__rank", F.row_number().over(order)).where(F.col("__rank") <= per_class).drop("__rank")
    return found.drop("__share").dropDuplicates(["doc_id"])
