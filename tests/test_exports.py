"""CSV export of nested and timestamp columns, per-type staging views and row previews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelake.operators import ingest, reports
from carelake.plans import ingest as ingest_jobs
from carelake.sources.csv import CSV_OPTIONS, write_csv


def test_csv_export_round_trips_lists_and_timestamps(spark, tmp_path):
    rows = [
        ("r1", ["a.json", "b.json", "b.json"], dt.datetime(2021, 3, 4, 5, 6, 7, 890000)),
        ("r2", [], None),
        ("r,3", ['quote " inside'], dt.datetime(1999, 12, 31, 23, 59, 59)),
    ]
    df = spark.createDataFrame(rows, "resource_id string, files array<string>, seen timestamp")
    write_csv(df, str(tmp_path / "audit"))
    back = spark.read.options(**CSV_OPTIONS).schema("resource_id string, files string, seen string").csv(
        str(tmp_path / "audit")
    )
    restored = back.select(
        "resource_id",
        F.from_json("files", "array<string>").alias("files"),
        F.to_timestamp("seen").alias("seen"),
    )
    assert sorted(restored.collect()) == sorted(df.collect())
    texts = {r["resource_id"]: r["seen"] for r in back.collect()}
    assert texts["r1"] == "2021-03-04T05:06:07.890Z"


def test_staging_views_split_the_staging_table_by_type(spark, data_root):
    base = str(data_root / "sf0.001")
    staged = ingest_jobs.stage_bundles(spark, base)
    names = ingest_jobs.register_staging_views(spark, staged)
    assert len(names) == len(ingest.SUPPORTED_TYPES)
    assert "staging_practitioner_role" in names and "staging_explanation_of_benefit" in names
    total = sum(spark.table(n).count() for n in names)
    assert total == staged.count()
    claims = spark.table("staging_claim")
    assert claims.where(F.col("resource_type") != "Claim").count() == 0


def test_preview_is_the_first_rows_in_key_order(spark):
    df = spark.createDataFrame([(i, f"n{i}") for i in (5, 3, 9, 1, None, 7)], "k int, name string")
    got = [r["k"] for r in reports.preview(df, "k", 3).collect()]
    assert got == [1, 3, 5]
    assert reports.preview(df, ["k"], 10).count() == 6
