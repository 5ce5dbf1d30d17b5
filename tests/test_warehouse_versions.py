"""The published warehouse: refreshes equal full builds, and readers keep the version they opened."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.operators import warehouse
from carelake.plans import warehouse_versions
from carelake.plans.claims import warehouse_inputs
from carelake.plans.warehouse_versions import ClaimsWarehouse
from table_compare import assert_same_multiset, rows_of_spark


def _changed(tables, step):
    """The tables after a small change: a condition, an encounter, an organization or a claim at a time."""
    some = F.pmod(F.xxhash64(F.lit(step), F.lit("x")), F.lit(7))
    edits = {
        0: ("conditions", "condition_id", "code_text"),
        1: ("encounters", "encounter_id", "encounter_class"),
        2: ("organizations", "organization_id", "organization_name"),
        3: ("claims", "claim_id", "claim_type_info"),
    }
    name, key, column = edits[step % 4]
    edited = F.when(F.pmod(F.hash(key), F.lit(7)) == some, F.lit(f"edited {step}")).otherwise(F.col(column))
    gone = F.pmod(F.hash("claim_id"), F.lit(50)) == step
    return tables | {name: tables[name].withColumn(column, edited)} | ({"claims": tables["claims"].where(~gone)} if step % 4 == 0 else {})


def test_refreshes_equal_full_builds(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse_versions, "MOST_LAYERS", 3)
    tables = warehouse_inputs(spark, str(data_root / "sf0.001"))
    published = ClaimsWarehouse(spark, str(tmp_path / "a"))
    other = ClaimsWarehouse(spark, str(tmp_path / "b"))
    with pytest.raises(FileNotFoundError):
        published.tables()
    assert published.refresh(tables).where("change = 'new'").count() == warehouse.fact_claim_item(**tables).count()
    first = published.tables()
    at_first = {name: df.count() for name, df in first.items()}
    other.build({name: df.limit(5) for name, df in tables.items()})
    for step in range(5):
        tables = _changed(tables, step)
        got = published.refresh(tables)
        expected = rows_of_spark(warehouse.fact_claim_item(**tables))
        assert_same_multiset(rows_of_spark(got.drop("change")), expected)
        assert_same_multiset(rows_of_spark(published.tables()["fact_claim_item"]), expected)
        claims = got.groupBy("change").agg(F.count_distinct("claim_id").alias("n")).collect()
        assert {r.change: r.n for r in claims}["same"] > 0
    assert {name: df.count() for name, df in first.items()} == at_first  # a reader's tables stay as they were
    assert other.tables()["dim_organizations"].count() <= 5
    names = published.create_views()
    assert_same_multiset(rows_of_spark(spark.sql("SELECT * FROM fact_claim_item")), expected)
    assert set(names) == set(at_first)


def test_values_that_move_between_columns_count_as_changes(spark):
    base = "claim_id string, patient_id string, provider_reference_id string, claim_type_info string, total_value double,"
    base += " diagnoses array<struct<diagnosis:string,sequence:int>>, all_insurances array<struct<coverage:string>>"
    rest = {
        "organizations": "organization_id string, organization_name string, organization_type string",
        "claim_items": "claim_id string, item_sequence int, item_type string, item_code string, item_display string, item_system string,"
        " service_start string, service_end string, net_value double, net_currency string, encounter string",
        "encounters": "encounter_id string, encounter_class string",
        "conditions": "condition_id string, code string, code_system string, codings array<struct<system:string,code:string,display:string>>,"
        " code_text string, category string, category_code string, category_codings array<struct<system:string,code:string,display:string>>",
    }
    empty = {name: spark.createDataFrame([], schema) for name, schema in rest.items()}
    states = [[("1", "x", None, None, None, [], [])], [("1", None, "x", None, None, [], [])], [("1", "x", None, None, None, [], [])] * 2]
    found = [
        warehouse_versions.claim_changes.claim_fingerprints(claims=spark.createDataFrame(s, base), **empty).first().fingerprint
        for s in states
    ]
    assert len(set(found)) == 3
