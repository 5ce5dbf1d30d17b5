"""Bundle file sources.

A landing folder of FHIR bundle files becomes the three-column table
``file_name, arrived_at, body`` used by the ingest jobs.  ``read_landing_folder``
reads raw ``.json`` files with Spark's binary file source (one row per file,
the file's modification time as its arrival); ``read_bundle_table`` reads a
table that already has that shape, with its schema declared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.ingest import BUNDLE_FILE_SCHEMA


def read_bundle_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of bundle files, read with the declared schema."""
    return spark.read.schema(BUNDLE_FILE_SCHEMA).parquet(path)


def read_landing_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Every file under ``folder`` (recursively) as ``file_name, arrived_at, body``.

    ``file_name`` is the path relative to ``folder``; the body is decoded as
    UTF-8.  Files are not filtered here: the ingest step itself ignores names
    that do not end in '.json' and reports unreadable bodies.
    """
    root = folder.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    name = F.regexp_replace(F.col("path"), r"^.*?" + _quote(root.split("://")[-1]) + "/", "")
    return files.select(
        name.alias("file_name"),
        F.col("modificationTime").alias("arrived_at"),
        F.decode(F.col("content"), "UTF-8").alias("body"),
    )


def _quote(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c != "/" else c for c in text)
