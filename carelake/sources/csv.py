"""CSV sources and sinks for text-heavy tables.

Note text spans lines and holds quotes and commas, so CSV is read and written
with a header, multi-line records and '"' as both quote and escape character
(a quote inside a field is doubled, as spreadsheets do).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, TimestampType

from carelake.functions.columns import iso_text

CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"'}


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header and quoted, possibly multi-line fields."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_ready(df: DataFrame) -> DataFrame:
    """``df`` with every column CSV can hold: lists, records and maps as JSON text,
    timestamps as ISO-8601 UTC text; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            c = F.to_json(c)
        elif isinstance(f.dataType, TimestampType):
            c = iso_text(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV that ``read_csv`` reads back.

    Values come back unchanged, except that CSV spells NULL and '' alike, so
    both read back as NULL.
    """
    csv_ready(df).write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "true").csv(path)


NOTES_SCHEMA = "note_id BIGINT, patient_uuid STRING, note_text STRING"


def read_notes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Clinical notes exported as CSV: ``note_id, patient_uuid, note_text``."""
    return read_csv(spark, path, NOTES_SCHEMA)
