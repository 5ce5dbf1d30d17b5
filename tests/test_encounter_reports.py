"""Encounter, prevalence and arrival reports against plain searches through the same rows."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carelake.operators import encounters, ingest
from carelake.operators import notes as note_ops
from carelake.plans import curate as curate_jobs
from carelake.plans import ingest as ingest_jobs
from carelake.plans.resource_counts import ResourceSketches
from table_compare import assert_same_multiset, rows_of_spark

FULL_DATE = re.compile(r"\d{4}-\d{2}-\d{2}")


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def base_dir(request, data_root):
    return str(data_root / request.param)


def date_of(text):
    try:
        return text if isinstance(text, str) and FULL_DATE.fullmatch(text) and dt.date.fromisoformat(text) else None
    except ValueError:
        return None


def id_in(resource, field):
    reference = (resource.get(field) or {}).get("reference")
    return None if reference is None else re.split("[:/]", reference)[-1]


def known_versions(history):
    """Rows of a history by type and id, with parsed texts."""
    found = defaultdict(list)
    for r in history.collect():
        found[r.resource_type, r.resource_id].append((r.valid_from, r.valid_to, r.version, json.loads(r.resource)))
    return found


def expected_as_known(history):
    found, rows = known_versions(history), Counter()

    def current(kind, key, at):
        return next((x for x in found[kind, key] if x[0] <= at and (x[1] is None or x[1] > at)), None)

    for (kind, key), versions in list(found.items()):
        for at, _, version, resource in versions if kind == "Encounter" else ():
            patient_id, provider_id = id_in(resource, "subject"), id_in(resource, "serviceProvider")
            patient, provider = current("Patient", patient_id, at), current("Organization", provider_id, at)
            about = (patient[2], patient[3].get("gender"), date_of(patient[3].get("birthDate"))) if patient else (None,) * 3
            by = (provider[2], provider[3].get("name")) if provider else (None, None)
            rows[(key, version, round(at.timestamp(), 6), patient_id, *about, provider_id, *by)] += 1
    return rows


def test_encounters_as_they_were_known(spark, base_dir):
    staged = spark.read.parquet(f"{base_dir}/fhir_resources.parquet")
    history = ingest.resource_history(staged)
    assert_same_multiset(rows_of_spark(encounters.encounters_as_known(history)), expected_as_known(history))


def test_later_corrections_change_no_earlier_row(spark):
    def resource(kind, key, hour, **fields):
        return kind, key, json.dumps({"resourceType": kind, "id": key, **fields}), hour, dt.datetime(2024, 1, 1, hour)

    visit = {"subject": {"reference": "urn:uuid:p"}, "serviceProvider": {"reference": "Organization/o"}}
    rows = [
        resource("Encounter", "early", 1, **visit),
        resource("Patient", "p", 2, gender="male", birthDate="1980"),
        resource("Encounter", "e", 3, **visit),
        resource("Organization", "o", 3, name="First"),
        resource("Patient", "p", 4, gender="female", birthDate="1980-02-03"),
    ]
    schema = "resource_type string, resource_id string, resource string, staging_id long, load_timestamp timestamp"
    found = []
    for later in ([], [resource("Encounter", "e", 5, status="finished", **visit), resource("Organization", "o", 6, name="Last")]):
        history = ingest.resource_history(spark.createDataFrame(rows + later, schema))
        known = encounters.encounters_as_known(history)
        found.append({(r.encounter_id, r.encounter_version): (r.gender, r.birth_date, r.provider_name) for r in known.collect()})
    assert found[0] == {("early", 1): (None, None, None), ("e", 1): ("male", None, "First")}
    assert found[1] == found[0] | {("e", 2): ("female", dt.date(1980, 2, 3), "First")}


# Made-up stays: provider, patient, class, first and last hour.
STAYS = [
    ("a", "p", "IMP", 0, 10), ("b", "p", "IMP", 10 + 720, 800), ("a", "p", "IMP", 801 + 720, None), ("a", "q", "IMP", 5, 5),
    ("a", "q", "AMB", 6, 7), ("a", "q", "IMP", 9, 3), (None, "r", "IMP", 20, 21), ("b", "r", "IMP", 0, 1), ("b", None, "IMP", 0, 4),
    ("c", "s", "AMB", 0, 1), ("b", "t", "IMP", 7, 9), ("b", "t", "IMP", 7, 9), ("b", "t", "IMP", 9, 12), ("a", "u", "IMP", None, 4),
]


def expected_scorecard(rows):
    month, found = dt.timedelta(hours=720), {}
    for provider in {r["provider_id"] for r in rows} - {None}:
        own = [r for r in rows if r["provider_id"] == provider]
        stays = [
            r for r in own
            if r["encounter_class"] == "IMP" and r["patient_id"] and r["start_datetime"] and r["end_datetime"]
            and r["end_datetime"] >= r["start_datetime"]
        ]
        back = sum(
            any(
                o is not r and o["patient_id"] == r["patient_id"] and o["encounter_class"] == "IMP" and o["start_datetime"]
                and r["end_datetime"] <= o["start_datetime"] <= r["end_datetime"] + month
                for o in rows
            )
            for r in stays
        )
        hours = [(r["end_datetime"] - r["start_datetime"]).total_seconds() / 3600 for r in stays]
        patients = len({r["patient_id"] for r in own} - {None})
        mean, rate = (round(sum(hours) / len(hours), 6), round(back / len(stays), 6)) if stays else (None, None)
        found[(provider, own[0]["provider_name"], len(own), patients, len(stays), mean, back, rate)] = 1
    return Counter(found)


def test_provider_scorecard(spark, base_dir):
    star = curate_jobs.bundles_to_encounter_star(spark, base_dir)
    assert_same_multiset(rows_of_spark(encounters.provider_scorecard(star)), expected_scorecard([r.asDict() for r in star.collect()]))
    start = dt.datetime(2024, 1, 1)
    times = [[h if h is None else start + dt.timedelta(hours=h) for h in row[3:]] for row in STAYS]
    made = [(str(i), row[1], row[0], row[0] and row[0].upper(), row[2], *t) for i, (row, t) in enumerate(zip(STAYS, times, strict=True))]
    schema = "encounter_id string, patient_id string, provider_id string, provider_name string, encounter_class string,"
    df = spark.createDataFrame(made, schema + " start_datetime timestamp, end_datetime timestamp")
    got = rows_of_spark(encounters.provider_scorecard(df))
    assert_same_multiset(got, expected_scorecard([r.asDict() for r in df.collect()]))
    assert {(row[0], row[6]) for row in got} == {("a", 2), ("b", 3), ("c", 0)}


def test_condition_prevalence(spark, base_dir):
    staged = curate_jobs.staged_resources(spark, base_dir)
    texts = staged.select("resource_type", "resource_id", F.to_json("v").alias("text"))
    rows = [(r.resource_type, r.resource_id, json.loads(r.text)) for r in texts.where("resource_type in ('Patient', 'Condition')").collect()]
    group = {}
    for kind, key, patient in rows:
        if kind == "Patient":
            born = date_of(patient.get("birthDate"))
            age = 2023 - int(born[:4]) if born and born <= "2023-12-31" else None  # every birthday has come on that day
            group[key] = patient.get("gender"), None if age is None else age // 10 * 10
    having = defaultdict(set)
    for kind, _, condition in rows:
        coding = ((condition.get("code") or {}).get("coding") or [{}])[0] if kind == "Condition" else {}
        patient = id_in(condition, "subject")
        if coding.get("code") is not None and patient in group:
            having[coding["code"], *group[patient]].add(patient)
    sizes = Counter(group.values())
    expected = Counter((*key, len(p), sizes[key[1:]], round(len(p) / sizes[key[1:]], 6)) for key, p in having.items())
    assert_same_multiset(rows_of_spark(encounters.condition_prevalence(staged)), expected)
    assert expected


def test_resources_by_day_come_from_stored_sketches(spark, base_dir, tmp_path):
    files = ingest_jobs.bundle_files(spark, base_dir).where("file_name is not null")
    log = ingest.ingest_log(ingest.parse_bundles(files))
    resources = ingest.valid_entries(ingest.entries_of(log)).select(F.to_date("arrived_at").alias("day"), "resource_type", "resource_id")
    ids = defaultdict(set)
    for r in resources.collect():
        ids[r.day, r.resource_type].add(r.resource_id)
    counts = ResourceSketches(spark, str(tmp_path))
    early = F.col("arrived_at") < F.lit(sorted(day for day, _ in ids)[len(ids) // 2]).cast("timestamp")
    counts.add(files.where(early))
    counts.add(files)
    counts.add(files)  # nothing new
    assert counts.files.last_batch(spark) == 1
    got = {(r.arrival_date, r.resource_type): (r.resources_that_day, r.resources_so_far) for r in counts.by_day().collect()}
    assert got.keys() == ids.keys()
    for (day, kind), found in got.items():
        so_far = set().union(*(v for (d, k), v in ids.items() if k == kind and d <= day))
        for estimate, exact in zip(found, (len(ids[day, kind]), len(so_far)), strict=True):
            assert abs(estimate - exact) <= 0.05 * exact + 1


# Made-up sentences, with what they affirm and deny.
SENTENCES = [
    ("Denies nausea or vomiting.", {"nausea": (0, 1), "vomiting": (0, 1)}),
    ("No edema but fatigue. Edema!", {"edema": (1, 1), "fatigue": (1, 0)}),
    ("Lockdown, pre-CKD; ckd2 and CKD", {"ckd": (2, 0)}),
    ("no chronic   kidney\ndisease, however dialysis not needed: dialysis", {"chronic kidney disease": (0, 1), "dialysis": (1, 1)}),
    ("Without shortness. Of breath. edema edema", {"edema": (2, 0)}),
    ("eGFR 3.5 not low.Fatigue", {"egfr": (1, 0), "fatigue": (0, 1)}),
    ("no but except no edema", {"edema": (0, 1)}),
    ("", {}), (None, {}), ("No", {}),
]


def plain_findings(text):
    """Mentions by walking through the words of each sentence."""
    found = defaultdict(lambda: [0, 0])
    for sentence in re.split(r"(?<=[.!?])\s+", text or ""):
        words, negated = re.findall(r"[^\W_]+", sentence.lower()), False
        for i, word in enumerate(words):
            negated = word in note_ops.NEGATIONS or (negated and word not in note_ops.NEGATION_ENDS)
            for term in note_ops.CKD_TERMS + note_ops.CKD_SYMPTOMS:
                if words[i : i + len(term.split())] == term.split():
                    found[term][negated] += 1
    return {term: tuple(n) for term, n in found.items()}


def test_note_findings(spark, base_dir):
    made = spark.createDataFrame([(i, "p", t) for i, (t, _) in enumerate(SENTENCES)] * 2, "note_id long, patient_uuid string, note_text string")
    for notes in (made, spark.read.parquet(f"{base_dir}/clinical_notes.parquet")):
        got = defaultdict(dict)
        for r in note_ops.note_findings(notes).collect():
            got[r.note_id][r.term] = r.affirmed, r.negated
        texts = {r.note_id: r.note_text for r in notes.collect()}
        assert got == {i: plain for i, text in texts.items() if (plain := plain_findings(text))}
    assert all(plain_findings(text) == found for text, found in SENTENCES)
