"""Warehouse inputs, version history, encounter star and patient stages against plain-Python readings."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from carelake.operators import curate, ingest
from carelake.plans import curate as curate_jobs
from carelake.plans import ingest as ingest_jobs
from carelake.plans import notes as note_jobs
from table_compare import assert_same_multiset, rows_of_spark
from test_curate import _parse, _staged_rows, field, first_or_self, text, winners


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def staged(request, spark, data_root):
    base_dir = str(data_root / request.param)
    return spark.read.parquet(f"{base_dir}/fhir_resources.parquet"), _staged_rows(base_dir)


def _id_of(reference):
    return None if reference is None else reference.replace("/", ":").rsplit(":", 1)[-1]


def _listed(v, name):
    found = field(v, name)
    return found if isinstance(found, list) else []


def test_claims(staged):
    df, rows = staged
    expected = Counter()
    for v in winners(rows, "Claim"):
        diagnoses = tuple(_id_of(text(field(d, "diagnosisReference", "reference"))) for d in _listed(v, "diagnosis"))
        plans = tuple(text(field(i, "coverage", "display")) for i in _listed(v, "insurance"))
        who = [_id_of(text(field(v, x, "reference"))) for x in ("patient", "provider")]
        expected[(text(field(v, "id")), *who, text(field(v, "type", "coding", 0, "code")), diagnoses, plans)] += 1
    got = curate.curate_claims(df).selectExpr(
        "claim_id", "patient_id", "provider_reference_id", "claim_type_info", "diagnoses.diagnosis", "all_insurances.coverage"
    )
    assert_same_multiset(rows_of_spark(got), expected)


def test_claim_items(staged):
    df, rows = staged
    expected = Counter()
    for v in winners(rows, "Claim"):
        for at, item in enumerate(_listed(v, "item")):
            coding = [text(field(item, "productOrService", "coding", 0, x)) for x in ("code", "display", "system")]
            visit = _id_of(text(field(first_or_self(field(item, "encounter")), "reference")))
            expected[(text(field(v, "id")), at, *coding, text(field(item, "net", "currency")), visit)] += 1
    got = curate.curate_claim_items(df).select(
        "claim_id", "item_position", "item_code", "item_display", "item_system", "net_currency", "encounter"
    )
    assert_same_multiset(rows_of_spark(got), expected)


def test_conditions_encounters_and_organizations(staged):
    df, rows = staged
    conditions = Counter(
        (text(field(v, "id")), text(field(v, "code", "coding", 0, "code")), len(field(v, "code", "coding") or []), text(field(v, "code", "text")))
        for v in winners(rows, "Condition")
    )
    got = curate.curate_conditions(df).selectExpr("condition_id", "code", "size(codings)", "code_text")
    assert_same_multiset(rows_of_spark(got), conditions)
    encounters = Counter(
        (text(field(v, "id")), text(field(v, "class", "code")), _id_of(text(field(v, "subject", "reference"))))
        for v in winners(rows, "Encounter")
    )
    got = curate.curate_encounters(df).select("encounter_id", "encounter_class", "patient_id")
    assert_same_multiset(rows_of_spark(got), encounters)
    organizations = Counter(
        (text(field(v, "id")), text(field(v, "name")), field(v, "active")) for v in winners(rows, "Organization")
    )
    got = curate.curate_organizations(df).select("organization_id", "organization_name", "active")
    assert_same_multiset(rows_of_spark(got), organizations)


def test_resource_history(staged):
    df, _ = staged
    copies = defaultdict(list)
    for r in df.collect():
        if _parse(r.resource) is not None:
            copies[r.resource_type, r.resource_id].append((r.load_timestamp, r.staging_id, r.resource))
    expected = set()
    for key, found in copies.items():
        found.sort()
        kept = [c for i, c in enumerate(found) if i == 0 or found[i - 1][2] != c[2]]
        ends = [c[0] for c in kept[1:]] + [None]
        expected |= {(*key, n, c[1], c[2], c[0], end, end is None) for n, (c, end) in enumerate(zip(kept, ends, strict=True), 1)}
    assert {tuple(r) for r in ingest.resource_history(df).collect()} == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_encounter_star(spark, data_root, folder):
    base = str(data_root / folder)
    held = defaultdict(dict)
    for r in ingest_jobs.stage_bundles(spark, base).collect():
        held[r.resource_type][r.resource_id] = _parse(r.resource)
    codes = defaultdict(set)
    for claim in held["Claim"].values():
        refs = [_id_of(text(field(d, "diagnosisReference", "reference"))) for d in _listed(claim, "diagnosis")]
        found = {text(field(held["Condition"].get(r), "code", "coding", 0, "code")) for r in refs} - {None}
        for item in _listed(claim, "item"):
            codes[_id_of(text(field(first_or_self(field(item, "encounter")), "reference")))] |= found
    expected = Counter()
    for key, v in held["Encounter"].items():
        patient, provider = (_id_of(text(field(v, x, "reference"))) for x in ("subject", "serviceProvider"))
        gender = text(field(held["Patient"].get(patient), "gender"))
        expected[(key, patient, gender, provider, text(field(held["Organization"].get(provider), "name")), tuple(sorted(codes[key])))] += 1
    got = curate_jobs.bundles_to_encounter_star(spark, base)
    names = ("encounter_id", "patient_id", "gender", "provider_id", "provider_name", "diagnosis_codes")
    assert_same_multiset(rows_of_spark(got.select(*names)), expected)


def test_latest_stage_by_patient(spark, data_root):
    base = str(data_root / "odd")
    times = {r.note_id: r.written_at for r in spark.read.parquet(f"{base}/note_dates.parquet").collect()}
    best = {}
    for r in note_jobs.note_features(spark, base).collect():
        if r.patient_uuid is not None and r.ckd_stage is not None:
            at = times.get(r.note_id)
            key = (at is not None, at.timestamp() if at else 0, r.note_id)
            if r.patient_uuid not in best or key > best[r.patient_uuid][0]:
                best[r.patient_uuid] = (key, (r.ckd_stage, r.egfr))
    got = {r.patient_uuid: (r.note_id, r.ckd_stage, r.egfr) for r in note_jobs.note_stage_by_patient(spark, base).collect()}
    assert got == {p: (key[2], *found) for p, (key, found) in best.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_kidney_disease_classifier_is_good_and_repeatable(spark, data_root, folder):
    base = str(data_root / folder)
    first = {r.note_id: r.probability for r in note_jobs.ckd_classifier(spark, base).collect()}
    labels = {r.note_id: r.ckd for r in spark.read.parquet(f"{base}/note_labels.parquet").collect()}
    recalls = []
    for wanted in (True, False):
        held = [first[n] for n, ckd in labels.items() if ckd == wanted and n % 5 == 0 and n in first]
        recalls.append(sum((p >= 0.5) == wanted for p in held) / len(held))
    again = {r.note_id: r.probability for r in note_jobs.ckd_classifier(spark, base).collect()}
    assert max(abs(again[n] - p) for n, p in first.items()) < 1e-9
    assert sum(recalls) / 2 >= 0.7
