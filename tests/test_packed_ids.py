"""Packed ids: short for UUIDs, reversible and distinct for any text."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.functions.columns import packed_id, unpacked_id
from carelake.operators import warehouse

# Made-up ids.
UUID = "0a1b2c3d-0000-4444-8888-00000000ffff"
IDS = [
    UUID, UUID.upper(), UUID + "\n", " " + UUID, UUID.replace("-", ""), UUID[:-1] + "g", "00000000-0000-0000-0000-000000000000",
    "", " ", "\0", "\0" * 16, "sixteen letters!", "Patient/7", "é" * 8, None,
]


def test_any_id_comes_back(spark):
    packed = spark.createDataFrame([(i,) for i in IDS], "id string").select("id", packed_id(F.col("id")).alias("packed"))
    rows = packed.select("*", unpacked_id(F.col("packed")).alias("back")).collect()
    assert [r.back for r in rows] == IDS
    assert len({None if r.packed is None else bytes(r.packed) for r in rows}) == len(IDS)
    assert len(rows[0].packed) == 16


def test_the_fact_shuffles_packed_ids(spark, sf001):
    names = ("claims", "organizations", "claim_items", "encounters", "conditions")
    fact = warehouse.fact_claim_item(**{name: spark.read.parquet(f"{sf001}/{name}.parquet").hint("merge") for name in names})
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("unhex") >= 8  # both keys of each of four joins
