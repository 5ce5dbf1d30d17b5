"""Reading a staged-resource table from a relational database.

Staging tables kept in a database are read in parallel: the numeric staging key is
split into ``partitions`` ranges between its lowest and highest value, each read by
its own task with its own connection, ``fetch_size`` rows per round trip.  Only the columns the jobs
use are selected, and a resource type filter is pushed into the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_staged_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    key_column: str = "staging_id",
    partitions: int = 64,
    fetch_size: int = 10_000,
    resource_type: str | None = None,
) -> DataFrame:
    """The staging table ``table`` as ``staging_id, resource_type, resource_id, resource, load_timestamp``.

    The key's range is asked of the database first; rows added meanwhile are still
    read, by the first and last task.
    """
    connection = spark.read.format("jdbc").option("url", url).options(**properties)
    ends = connection.option("query", f"SELECT MIN({key_column}), MAX({key_column}) FROM {table}").load().first()
    reader = (
        spark.read.format("jdbc")
        .options(**properties)
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", key_column)
        .option("lowerBound", str(ends[0] or 0))
        .option("upperBound", str((ends[1] or 0) + 1))
        .option("numPartitions", str(partitions))
        .option("fetchsize", str(fetch_size))
    )
    df = reader.load().select(
        key_column, "resource_type", "resource_id", "resource", "load_timestamp"
    ).withColumnRenamed(key_column, "staging_id")
    if resource_type is not None:
        df = df.where(df["resource_type"] == resource_type)
    return df
