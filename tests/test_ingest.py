"""Bundle ingest jobs against a plain-Python reading of the same files."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carelake.operators import ingest
from carelake.plans import ingest as jobs
from table_compare import assert_same_multiset, rows_of_spark

_BLANK = re.compile(r"^[ \t\n\x0b\f\r]*$")


def _no_constants(token):
    raise ValueError(token)


def _classify(body):
    """(file_reason, entries) for one body, read with Python's json module."""
    if body is None or _BLANK.match(body):
        return "empty", None
    try:
        doc = json.loads(body, parse_constant=_no_constants)
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict) or not isinstance(doc.get("entry"), list):
        return "no_entry", None
    return None, doc["entry"]


def _entry(e):
    """(reason, type, id, resource) of one entry."""
    res = e.get("resource") if isinstance(e, dict) else None
    if not isinstance(res, dict):
        return "no_resource", None, None, None
    rt, rid = res.get("resourceType"), res.get("id")
    rt = rt if isinstance(rt, str) else None
    rid = rid if isinstance(rid, str) else None
    if not rt:
        return "no_type", rt, None, res
    if not rid:
        return "no_id", rt, None, res
    if rt not in ingest.SUPPORTED_TYPES:
        return "unsupported_type", rt, rid, res
    return None, rt, rid, res


def _brute(rows):
    bad, entries = [], []
    for name, arrived, body in rows:
        if not name.endswith(".json"):
            continue
        reason, items = _classify(body)
        if reason:
            bad.append((name, reason))
            continue
        for pos, e in enumerate(items):
            r, rt, rid, res = _entry(e)
            entries.append(dict(file=name, arrived=arrived, pos=pos, reason=r, rt=rt, rid=rid, res=res))
    return bad, entries


def _first_writes(entries, key):
    best = {}
    for e in entries:
        k = key(e)
        order = (e["arrived"], e["file"], e["pos"])
        if k not in best or order < best[k][0]:
            best[k] = (order, e)
    return {k: v[1] for k, v in best.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, spark, data_root, tmp_path_factory):
    base = data_root / request.param
    if not base.exists():
        pytest.skip(f"{base} not present")
    spark.conf.set("carelake.output.dir", str(tmp_path_factory.mktemp("ingest")))
    rows = [tuple(r) for r in jobs.bundle_files(spark, str(base)).collect()]
    yield str(base), _brute(rows)
    spark.conf.unset("carelake.output.dir")


def test_bad_bundle_report(spark, folder):
    base, (bad, _) = folder
    assert_same_multiset(rows_of_spark(jobs.bad_bundle_report(spark, base)), Counter(bad))


def test_bundle_resources(spark, folder):
    base, (_, entries) = folder
    want = Counter(
        (e["file"], e["pos"], e["rt"], e["rid"])
        for e in entries
        if e["reason"] in (None, "unsupported_type")
    )
    assert_same_multiset(rows_of_spark(jobs.bundle_resources(spark, base)), want)


def test_rejected_entries(spark, folder):
    base, (_, entries) = folder
    want = Counter((e["file"], e["pos"], e["reason"], e["rt"]) for e in entries if e["reason"])
    assert_same_multiset(rows_of_spark(jobs.rejected_entries(spark, base)), want)


def test_stage_bundles_and_totals(spark, folder):
    base, (_, entries) = folder
    ok = [e for e in entries if e["reason"] is None]
    won = _first_writes(ok, lambda e: (e["rt"], e["rid"]))
    staged = jobs.stage_bundles(spark, base)
    got = {(r[0], r[1]): (json.loads(r[2]), r[3]) for r in staged.collect()}
    assert len(got) == staged.count() == len(won)
    assert got == {k: (e["res"], e["file"]) for k, e in won.items()}
    # a second load of the same files adds nothing
    assert jobs.stage_bundles(spark, base).count() == len(won)
    offered = Counter(e["rt"] for e in ok)
    written = Counter(k[0] for k in won)
    want = Counter((t, offered[t], written[t]) for t in ingest.SUPPORTED_TYPES)
    assert_same_multiset(rows_of_spark(jobs.load_totals(spark, base)), want)


def test_organization_load_and_audits(spark, folder):
    base, (_, entries) = folder
    valid = [
        e for e in entries
        if e["reason"] in (None, "unsupported_type") and e["file"].rsplit("/", 1)[-1].startswith("hospital_")
    ]
    orgs = [e for e in valid if e["reason"] is None and e["rt"] == "Organization"]
    won = _first_writes(orgs, lambda e: e["rid"])
    got = {r[0]: (json.loads(r[1]), r[2]) for r in jobs.load_organization_bundles(spark, base).collect()}
    assert got == {k: (e["res"], e["file"]) for k, e in won.items()}
    occ = Counter(e["rid"] for e in valid)
    assert_same_multiset(rows_of_spark(jobs.id_occurrences(spark, base)), Counter(occ.items()))
    files = defaultdict(list)
    for e in valid:
        files[e["rid"]].append(e["file"])
    want = Counter((k, tuple(sorted(v))) for k, v in files.items())
    assert_same_multiset(rows_of_spark(jobs.id_source_files(spark, base)), want)


def test_practitioner_load_and_audit(spark, folder):
    base, (_, entries) = folder
    prac = [e for e in entries if e["file"].rsplit("/", 1)[-1].startswith("practitioner_")]
    ok = [e for e in prac if e["reason"] is None and e["rt"] in ("Practitioner", "PractitionerRole")]
    won = _first_writes(ok, lambda e: (e["rt"], e["rid"]))
    got = {(r[0], r[1]): (json.loads(r[2]), r[3]) for r in jobs.load_practitioner_bundles(spark, base).collect()}
    assert got == {k: (e["res"], e["file"]) for k, e in won.items()}
    ids = defaultdict(set)
    for e in prac:
        if e["rt"]:
            ids[e["rt"]].update([e["rid"]] if e["rid"] else [])
    want = Counter((t, len(v)) for t, v in ids.items())
    assert_same_multiset(rows_of_spark(jobs.unique_ids_by_type(spark, base)), want)


def test_dedupe_staged_resources(spark, data_root, tmp_path):
    base = str(data_root / "odd")
    spark.conf.set("carelake.output.dir", str(tmp_path))
    try:
        rows = jobs.dedupe_staged_resources(spark, base)
        groups = defaultdict(list)
        staged = spark.read.parquet(f"{base}/fhir_resources.parquet")
        for r in staged.select("resource_type", "resource_id", "staging_id", "resource").collect():
            groups[(r[0], r[1])].append((r[2], r[3]))
        want = Counter()
        for (t, i), v in groups.items():
            sid, text = min(v)
            want[(t, i, sid, text, len(v), len({x[1] for x in v}))] += 1
        assert_same_multiset(rows_of_spark(rows), want)
        again = ingest.dedupe_staged(rows.drop("copies", "versions"))
        assert again.where((F.col("copies") != 1) | (F.col("versions") != 1)).count() == 0
    finally:
        spark.conf.unset("carelake.output.dir")
