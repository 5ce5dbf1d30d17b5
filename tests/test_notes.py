"""Clinical-note operators against plain-Python readings, plus cleaning laws and a CSV round trip."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.operators import notes
from carelake.plans import notes as note_jobs
from carelake.sources.csv import read_notes_csv, write_csv
from table_compare import assert_same_multiset, rows_of_spark

_RUNS = re.compile(r"[a-z0-9]+")
_EGFR = re.compile(r"(?<![A-Za-z0-9_])egfr\s*[:=]?\s*([0-9]+)", re.IGNORECASE | re.ASCII)
_CREATININE = re.compile(
    r"(?<![A-Za-z0-9_])(?:creatinine|cr)\s*[:=]?\s*([0-9]+(?:\.[0-9]+)?)", re.IGNORECASE | re.ASCII
)


def _clean(text, stops):
    return " ".join(t for t in _RUNS.findall((text or "").lower()) if t not in stops)


def _stage(egfr):
    if egfr is None:
        return None
    for name, bound in (("1", 90), ("2", 60), ("3a", 45), ("3b", 30), ("4", 15)):
        if egfr >= bound:
            return name
    return "5"


def _distinct_notes(base_dir):
    t = pq.read_table(f"{base_dir}/clinical_notes.parquet", columns=["note_id", "patient_uuid", "note_text"])
    seen = {}
    for note_id, patient, text in zip(*(t.column(c).to_pylist() for c in t.column_names)):
        seen.setdefault(note_id, (patient, text or ""))
    return seen


@pytest.fixture(scope="module")
def stops(spark):
    return set(notes.default_stop_words())


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_clean_notes_match_python(spark, folder, stops):
    expected = Counter((nid, _clean(text, stops)) for nid, (_, text) in _distinct_notes(folder).items())
    got = notes.clean_notes(spark.read.parquet(f"{folder}/clinical_notes.parquet"), sorted(stops))
    assert_same_multiset(rows_of_spark(got), expected)


def test_note_features_match_python(spark, folder, stops):
    mentions = [_clean(t, stops) for t in notes.CKD_TERMS]
    symptoms = [_clean(t, stops) for t in notes.CKD_SYMPTOMS]
    expected = Counter()
    for nid, (patient, text) in _distinct_notes(folder).items():
        cleaned = _clean(text, stops)
        m = any(t in cleaned for t in mentions)
        s = any(t in cleaned for t in symptoms)
        e = _EGFR.search(text)
        c = _CREATININE.search(text)
        egfr = int(e.group(1)) if e and len(e.group(1)) < 10 else None
        creat = round(float(c.group(1)), 6) if c else None
        expected[(nid, patient, m, s, m and s, egfr, creat, _stage(egfr))] += 1
    got = notes.note_features(spark.read.parquet(f"{folder}/clinical_notes.parquet"), sorted(stops))
    assert_same_multiset(rows_of_spark(got), expected)


def test_cleaning_laws(spark):
    # Made-up note texts for the test.
    rows = [
        (1, "p", "Patient: CKD stage 3a, eGFR=52; creatinine 1.6 mg/dL.\nNo edema."),
        (2, "p", "SHORTNESS of breath -- fatigue!!"),
        (3, "p", None),
        (4, "p", "   "),
    ]
    df = spark.createDataFrame(rows, "note_id bigint, patient_uuid string, note_text string")
    stop_list = ["of", "no", "and", "the", "a"]
    once = notes.clean_notes(df, stop_list)
    twice = notes.clean_notes(once.select("note_id", F.lit("p").alias("patient_uuid"), F.col("cleaned_text").alias("note_text")), stop_list)
    assert rows_of_spark(once) == rows_of_spark(twice)
    shouted = df.withColumn("note_text", F.upper(F.regexp_replace("note_text", r"[ ]", " !; ")))
    assert rows_of_spark(notes.clean_notes(shouted, stop_list)) == rows_of_spark(once)
    no_stops = {r[0]: r[1] for r in notes.clean_notes(df, []).collect()}
    for nid, _, text in rows:
        assert len(no_stops[nid].split()) == len(_RUNS.findall((text or "").lower()))
    features = {r["note_id"]: r for r in notes.note_features(df, stop_list).collect()}
    assert features[1]["egfr"] == 52 and features[1]["ckd_stage"] == "3a" and features[1]["creatinine"] == 1.6
    assert features[2]["ckd_symptoms"] and not features[2]["ckd_mentions"]
    assert features[3]["egfr"] is None and features[3]["ckd_stage"] is None


def test_csv_round_trip_keeps_multiline_quoted_notes(spark, tmp_path):
    # Made-up notes with quotes, commas, line breaks and an empty text.
    rows = [
        (1, "a", 'He said "eGFR: 40", then left,\nreturned "later".'),
        (2, "b", "line one\r\nline two, with comma"),
        (3, "c", ""),
        (4, "d", None),
    ]
    df = spark.createDataFrame(rows, "note_id bigint, patient_uuid string, note_text string")
    write_csv(df, str(tmp_path / "notes"))
    back = read_notes_csv(spark, str(tmp_path / "notes"))
    # CSV spells NULL and '' alike; notes count NULL text as '' anyway.
    as_text = F.coalesce(F.col("note_text"), F.lit("")).alias("note_text")
    assert sorted(back.select("note_id", "patient_uuid", as_text).collect()) == sorted(
        df.select("note_id", "patient_uuid", as_text).collect()
    )
    from_csv = note_jobs.note_features_from_csv(spark, str(tmp_path / "notes"))
    direct = notes.note_features(df, notes.default_stop_words())
    assert rows_of_spark(from_csv) == rows_of_spark(direct)


def test_tfidf_matches_python(spark, folder):
    docs = {nid: _RUNS.findall(text.lower()) for nid, (_, text) in _distinct_notes(folder).items()}
    n = len(docs)
    df_counts = Counter(t for toks in docs.values() for t in set(toks))
    expected = Counter()
    for nid, toks in docs.items():
        for term, tf in Counter(toks).items():
            expected[(nid, term, tf, round(tf * math.log((n + 1) / (df_counts[term] + 1)), 6))] += 1
    got = notes.note_model_features(spark.read.parquet(f"{folder}/clinical_notes.parquet"))
    assert_same_multiset(rows_of_spark(got), expected)
