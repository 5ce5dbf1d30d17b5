"""Derived tables follow their inputs: new files count at once, earlier results stay readable."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from carelake.operators import curate, ingest
from carelake.plans import claims, panel
from carelake.plans import ingest as ingest_jobs
from carelake.sources.tables import read_newest, write_parquet
from table_compare import assert_same_multiset, rows_of_spark

NOON = dt.datetime(2024, 1, 1, 12)
FILES = "file_name string, arrived_at timestamp, body string"


def _bundle(*ids: str) -> str:
    return json.dumps({"entry": [{"resource": {"resourceType": "Patient", "id": i}} for i in ids]})


def _land(spark, base, name: str, body: str) -> None:
    rows = spark.createDataFrame([(name, NOON, body)], FILES).coalesce(1)
    rows.write.mode("append").parquet(f"{base}/bundle_files.parquet")


def test_a_file_that_arrives_later_is_staged(spark, tmp_path):
    _land(spark, tmp_path, "landing/a.json", _bundle("1"))
    first = ingest_jobs.stage_bundles(spark, str(tmp_path))
    assert first.count() == 1
    log = ingest_jobs.ingest_log(spark, str(tmp_path))
    _land(spark, tmp_path, "landing/b.json", _bundle("1", "2"))
    assert ingest_jobs.stage_bundles(spark, str(tmp_path)).count() == 2
    assert log.count() == 1
    counts = {(r.file_name[-6:], r.offered, r.written) for r in ingest_jobs.load_counts_by_file(spark, str(tmp_path)).collect()}
    assert counts == {("a.json", 1, 1), ("b.json", 2, 1)}


def test_fact_and_panel_are_rebuilt_when_rows_arrive(spark, data_root, tmp_path):
    source = data_root / "sf0.001"
    tables = [*claims.WAREHOUSE_INPUTS, "country_indicators"]
    rows = {t: spark.read.parquet(f"{source}/{t}.parquet") for t in tables}
    for name, df in rows.items():
        df.limit(20).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    few_claims, few_years = claims.fact_claim_item(spark, str(tmp_path)), panel.distinct_years(spark, str(tmp_path))
    before, cleaned = few_claims.count(), panel.clean_panel(spark, str(tmp_path))
    countries = cleaned.count()
    for name, df in rows.items():
        df.write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    assert claims.fact_claim_item(spark, str(tmp_path)).count() > before
    assert panel.clean_panel(spark, str(tmp_path)).count() > countries
    assert (few_claims.count(), cleaned.count()) == (before, countries)
    assert few_years.count() > 0


def test_a_second_write_leaves_the_first_result_readable(spark, tmp_path):
    first = write_parquet(spark.range(3), f"{tmp_path}/numbers")
    second = write_parquet(spark.range(5), f"{tmp_path}/numbers")
    assert (first.count(), second.count(), read_newest(spark, f"{tmp_path}/numbers").count()) == (3, 5, 5)
    with pytest.raises(FileNotFoundError):
        read_newest(spark, f"{tmp_path}/nothing")


# Bodies made up for the test, most of them damaged on purpose.
BODIES = {
    "good": (_bundle("1"), None),
    "repeated_key": ('{"entry": [], "entry": [{"resource": {"resourceType": "Patient", "id": "7", "id": "8"}}]}', None),
    "junk_after": (_bundle("1") + " junk}", "malformed"),
    "two_documents": (_bundle("1") + _bundle("2"), "malformed"),
    "list_closed_early": (_bundle("1") + "], [1", "malformed"),
    "two_numbers": ("12 13", "malformed"),
    "number": ("12", "no_entry"),
    "entry_is_text": ('{"entry": "x"}', "no_entry"),
    "entry_is_null": ('{"entry": null}', "no_entry"),
    "blank": (" \n", "empty"),
    "null": (None, "empty"),
}


@pytest.mark.parametrize("large_body", [ingest.LARGE_BODY, 0])
def test_only_one_whole_json_document_is_a_good_file(spark, monkeypatch, large_body):
    monkeypatch.setattr(ingest, "LARGE_BODY", large_body)
    files = spark.createDataFrame([(f"{n}.json", NOON, b) for n, (b, _) in BODIES.items()], FILES)
    got = {r.file_name[:-5]: r.reason for r in ingest.parse_bundles(files).collect()}
    assert got == {n: reason for n, (_, reason) in BODIES.items()}


@pytest.mark.parametrize("large_body", [ingest.LARGE_BODY, 0])
def test_text_that_holds_json_is_no_resource(spark, monkeypatch, large_body):
    monkeypatch.setattr(ingest, "LARGE_BODY", large_body)
    patient = {"resourceType": "Patient", "id": "1"}
    entries = [{"resource": patient}, {"resource": json.dumps(patient)}, json.dumps({"resource": patient}), {"resource": {}},
               {"resource": None}, {"resource": {**patient, "id": 5}}, {"resource": {**patient, "resourceType": "Basic"}}]
    files = spark.createDataFrame([("a.json", NOON, json.dumps({"entry": entries}))], FILES)
    log = ingest.ingest_log(ingest.parse_bundles(files))
    reasons = [r.reason for r in log.orderBy("entry_position").collect()]
    assert reasons == [None, "no_resource", "no_resource", "no_type", "no_resource", "no_id", "unsupported_type"]


def test_large_bodies_give_the_same_log(spark, data_root, monkeypatch):
    files = ingest_jobs.bundle_files(spark, str(data_root / "odd"))
    usual = rows_of_spark(ingest.ingest_log(ingest.parse_bundles(files)))
    monkeypatch.setattr(ingest, "LARGE_BODY", 5_000)
    assert_same_multiset(rows_of_spark(ingest.ingest_log(ingest.parse_bundles(files))), usual)


def test_staged_text_with_more_after_the_document_is_skipped(spark):
    texts = ['{"id": "1"}', '{"id": "2"} trailing', '{"id": "3", "id": "4"}']
    rows = [("Organization", str(i), t, i, NOON) for i, t in enumerate(texts)]
    staged = spark.createDataFrame(
        rows, "resource_type string, resource_id string, resource string, staging_id long, load_timestamp timestamp"
    )
    assert {r.organization_id for r in curate.curate_organizations(staged).collect()} == {"1", "4"}
