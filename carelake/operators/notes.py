"""Clinical notes: cleaning, kidney-disease keyword flags, lab values, TF-IDF.

Everything here is JVM-side column work: tokenising is a regex split plus a
higher-order ``filter`` against the stop list, flags are substring tests on
the cleaned text, and lab values are regex extractions on the raw text.  The
TF-IDF weights are two aggregations (term counts per note, note counts per
term) and one join on the term.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kidney-disease terms; a note mentions CKD when its cleaned text contains one.
CKD_TERMS = (
    "chronic kidney disease",
    "ckd",
    "egfr",
    "creatinine",
    "renal insufficiency",
    "kidney failure",
    "dialysis",
)

# Symptoms that often come with CKD.
CKD_SYMPTOMS = (
    "fatigue",
    "swelling",
    "edema",
    "nausea",
    "vomiting",
    "shortness of breath",
    "high blood pressure",
    "hypertension",
)

# A lab label not glued to a preceding word character, an optional ':' or '=',
# then the number.  Matching ignores case.
EGFR_PATTERN = r"(?i)(?<![A-Za-z0-9_])egfr\s*[:=]?\s*([0-9]+)"
CREATININE_PATTERN = r"(?i)(?<![A-Za-z0-9_])(?:creatinine|cr)\s*[:=]?\s*([0-9]+(?:\.[0-9]+)?)"

# Lower eGFR bound of each CKD stage, highest first; below the last bound is stage 5.
CKD_STAGE_BOUNDS = (("1", 90), ("2", 60), ("3a", 45), ("3b", 30), ("4", 15))

# Words that negate what follows them in a sentence, and words that end this.
NEGATIONS = ("no", "not", "without", "denies", "denied")
NEGATION_ENDS = ("but", "however", "except")

TOKEN_SEPARATOR = "[^a-z0-9]+"


def default_stop_words() -> list[str]:
    """Spark's standard English stop-word list (needs an active session)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def distinct_notes(notes: DataFrame) -> DataFrame:
    """One row per note_id (repeated rows are copies); NULL text becomes ''."""
    return notes.dropDuplicates(["note_id"]).select(
        "note_id", "patient_uuid", F.coalesce(F.col("note_text"), F.lit("")).alias("note_text")
    )


def tokens(text: Column) -> Column:
    """Maximal runs of ASCII letters and digits of the lower-cased text, in order."""
    return F.filter(F.split(F.lower(text), TOKEN_SEPARATOR), lambda t: t != F.lit(""))


def clean_text(text: Column, stop_words: Sequence[str]) -> Column:
    """Tokens without stop words, joined by single spaces ('' when none remain)."""
    kept = tokens(text)
    if stop_words:
        stops = list(stop_words)
        kept = F.filter(kept, lambda t: ~t.isin(stops))
    return F.array_join(kept, " ")


def clean_term(term: str, stop_words: Sequence[str]) -> str:
    """A search term cleaned the way note text is, so the two can be compared."""
    stops = set(stop_words)
    return " ".join(t for t in re.split(TOKEN_SEPARATOR, term.lower()) if t and t not in stops)


def clean_notes(notes: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    return distinct_notes(notes).select("note_id", clean_text(F.col("note_text"), stop_words).alias("cleaned_text"))


def _contains_any(text: Column, terms: Sequence[str]) -> Column:
    cond = F.lit(False)
    for term in terms:
        cond = cond | text.contains(term)
    return cond


def _first_number(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def ckd_stage(egfr: Column) -> Column:
    stage = F.when(egfr.isNotNull(), F.lit("5"))
    for name, bound in reversed(CKD_STAGE_BOUNDS):
        stage = F.when(egfr >= F.lit(bound), F.lit(name)).otherwise(stage)
    return stage


def note_features(notes: DataFrame, stop_words: Sequence[str], keep_text: bool = False) -> DataFrame:
    """One row per note: CKD keyword and symptom flags, eGFR, creatinine and CKD stage."""
    cleaned = clean_text(F.col("note_text"), stop_words)
    mention_terms = [clean_term(t, stop_words) for t in CKD_TERMS]
    symptom_terms = [clean_term(t, stop_words) for t in CKD_SYMPTOMS]
    text = F.col("note_text")
    base = distinct_notes(notes).select(
        "note_id",
        "patient_uuid",
        *(["note_text"] if keep_text else []),
        _contains_any(cleaned, mention_terms).alias("ckd_mentions"),
        _contains_any(cleaned, symptom_terms).alias("ckd_symptoms"),
        _first_number(text, EGFR_PATTERN).try_cast("int").alias("egfr"),
        _first_number(text, CREATININE_PATTERN).try_cast("double").alias("creatinine"),
    )
    return base.select(
        "note_id",
        "patient_uuid",
        *(["note_text"] if keep_text else []),
        "ckd_mentions",
        "ckd_symptoms",
        (F.col("ckd_mentions") & F.col("ckd_symptoms")).alias("ckd_with_symptoms"),
        "egfr",
        "creatinine",
        ckd_stage(F.col("egfr")).alias("ckd_stage"),
    )


def note_terms(notes: DataFrame) -> DataFrame:
    """``(note_id, term, tf)``: how often each token occurs in each distinct note."""
    exploded = distinct_notes(notes).select("note_id", F.explode(tokens(F.col("note_text"))).alias("term"))
    return exploded.groupBy("note_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def term_document_counts(terms: DataFrame) -> DataFrame:
    """``(term, df)``: the number of notes holding each term."""
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def idf(df: Column, n: int) -> Column:
    """Smoothed inverse document frequency ln((n + 1) / (df + 1))."""
    return F.log((F.lit(n) + 1.0) / (df + 1.0))


def term_weights(terms: DataFrame, notes: int) -> DataFrame:
    """TF-IDF weight of every row of ``terms(note_id, term, tf)`` from ``notes`` notes in all."""
    return terms.join(term_document_counts(terms), "term").select(
        "note_id", "term", "tf", (F.col("tf") * idf(F.col("df"), notes)).alias("weight")
    )


def note_model_features(notes: DataFrame) -> DataFrame:
    """TF-IDF weight of every (note, term) pair."""
    return term_weights(note_terms(notes), notes.select("note_id").distinct().count())


def latest_stages(features: DataFrame, dates: DataFrame) -> DataFrame:
    """Each patient's latest known CKD stage, by the time of the note, then by its id.

    Notes without a time count as older than all others; notes without a stage hide
    no earlier stage.
    """
    staged = features.where("patient_uuid is not null and ckd_stage is not null")
    dated = staged.join(dates.select("note_id", "written_at"), "note_id", "left")
    latest = dated.groupBy("patient_uuid").agg(
        F.max(F.struct("written_at", "note_id", "ckd_stage", "egfr")).alias("n")
    )
    return latest.select("patient_uuid", "n.ckd_stage", "n.egfr", "n.note_id", "n.written_at")


def note_findings(notes: DataFrame) -> DataFrame:
    """``note_id, term, affirmed, negated``: mentions of each CKD term and symptom, told apart by negation.

    A sentence is cut before every word that negates or ends a negation.  What such a
    part mentions is negated if it begins with a negation, as the nearest word of either
    kind decides.  Terms match whole words in one sentence.
    """

    def any_of(words: Sequence[str]) -> str:
        return f" (?:{'|'.join(words)})(?: |$)"

    words = F.transform(
        F.split("note_text", r"(?<=[.!?])\s+"),
        lambda s: F.concat(F.lit(" "), F.array_join(F.regexp_extract_all(F.lower(s), F.lit(r"([\p{L}\p{N}]+)")), " ")),
    )
    parts = F.flatten(F.transform(words, lambda s: F.split(s, f"(?={any_of(NEGATIONS + NEGATION_ENDS)})")))
    told_apart = distinct_notes(notes).select("note_id", parts.alias("parts")).select(
        "note_id",
        F.array_join(F.filter("parts", lambda p: ~p.rlike("^" + any_of(NEGATIONS))), " |").alias("plain"),
        F.array_join(F.filter("parts", lambda p: p.rlike("^" + any_of(NEGATIONS))), " |").alias("denied"),
    )

    def count(text: str, term: str) -> Column:
        return F.regexp_count(text, F.lit(f"(?<= ){term}(?= |$)")).cast("long")

    found = F.array(
        *(
            F.struct(F.lit(t).alias("term"), count("plain", t).alias("affirmed"), count("denied", t).alias("negated"))
            for t in CKD_TERMS + CKD_SYMPTOMS
        )
    )
    return told_apart.select("note_id", F.inline(found)).where("affirmed + negated > 0")
