"""Encounter star schema: patients, providers and diagnoses around one encounter fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import BARE_DATE, reference_id
from carelake.functions.variants import get, json_document
from carelake.operators import curate

READMITTED_WITHIN = 30 * 24 * 3600 * 1_000_000  # microseconds after a stay's end


def _full_date(text: Column) -> Column:
    return F.when(text.rlike(BARE_DATE), F.try_to_date(text))


def dim_patient(staged: DataFrame) -> DataFrame:
    """``patient_id, gender, birth_date`` of every Patient; partial birth dates are NULL."""
    v = F.col("v")
    return curate.staged_of_type(staged, "Patient").select(
        F.col("resource_id").alias("patient_id"),
        get(v, "$.gender").alias("gender"),
        _full_date(get(v, "$.birthDate")).alias("birth_date"),
    )


def dim_provider(staged: DataFrame) -> DataFrame:
    """``provider_id, provider_name`` of every Organization."""
    return curate.staged_of_type(staged, "Organization").select(
        F.col("resource_id").alias("provider_id"), get(F.col("v"), "$.name").alias("provider_name")
    )


def encounter_diagnoses(claims: DataFrame, claim_items: DataFrame, conditions: DataFrame) -> DataFrame:
    """``encounter_id, diagnosis_code``: codes of the conditions on any claim with a line for the encounter."""
    lines = claim_items.where("encounter is not null").select("claim_id", F.col("encounter").alias("encounter_id"))
    referred = claims.select("claim_id", F.explode("diagnoses.diagnosis").alias("condition_id")).distinct()
    codes = conditions.where("code is not null").select("condition_id", F.col("code").alias("diagnosis_code"))
    found = lines.distinct().join(referred.join(codes, "condition_id"), "claim_id")
    return found.select("encounter_id", "diagnosis_code").distinct()


def fact_encounter(
    staged: DataFrame, patients: DataFrame, providers: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """One row per Encounter with its patient, provider and sorted diagnosis codes.

    Ids without a match give NULLs, encounters without diagnoses an empty list.
    """
    providers_of = curate.staged_of_type(staged, "Encounter").select(
        get(F.col("v"), "$.id").alias("encounter_id"),
        reference_id(get(F.col("v"), "$.serviceProvider.reference")).alias("provider_id"),
    )
    codes = diagnoses.groupBy("encounter_id").agg(F.sort_array(F.collect_set("diagnosis_code")).alias("codes"))
    rows = (
        curate.curate_encounters(staged)
        .join(providers_of, "encounter_id", "left")
        .join(patients, "patient_id", "left")
        .join(providers, "provider_id", "left")
        .join(codes, "encounter_id", "left")
    )
    return rows.select(
        "encounter_id", "patient_id", "gender", "birth_date", "provider_id", "provider_name",
        "encounter_class", "start_datetime", "end_datetime",
        F.coalesce("codes", F.array().cast("array<string>")).alias("diagnosis_codes"),
    )


def encounters_as_known(history: DataFrame) -> DataFrame:
    """Every version of each Encounter with its patient and provider as they were on file then.

    ``history`` is the result of ``ingest.resource_history``.  Texts are read into the few
    fields that matter before any join, and each join is on the id, with the time as
    a further condition: at most one version is current at a time.
    """
    v = F.col("v")

    def versions(resource_type: str, prefix: str, **fields: Column) -> DataFrame:
        parsed = history.where(F.col("resource_type") == resource_type).withColumn("v", json_document(F.col("resource")))
        named = [column.alias(name) for name, column in fields.items()]
        return parsed.select(
            F.col("resource_id").alias(f"{prefix}_id"),
            F.col("version").alias(f"{prefix}_version"),
            F.col("valid_from").alias(f"{prefix}_from"),
            F.col("valid_to").alias(f"{prefix}_to"),
            *named,
        )

    def current(rows: DataFrame, known: DataFrame, prefix: str) -> DataFrame:
        known = known.withColumnRenamed(f"{prefix}_id", "_known_id")
        begun = F.col(f"{prefix}_from") <= F.col("encounter_from")
        lasts = F.col(f"{prefix}_to").isNull() | (F.col(f"{prefix}_to") > F.col("encounter_from"))
        return rows.join(known, (F.col(f"{prefix}_id") == F.col("_known_id")) & begun & lasts, "left").drop("_known_id")

    rows = versions(
        "Encounter",
        "encounter",
        patient_id=reference_id(get(v, "$.subject.reference")),
        provider_id=reference_id(get(v, "$.serviceProvider.reference")),
    )
    patients = versions("Patient", "patient", gender=get(v, "$.gender"), birth_date=_full_date(get(v, "$.birthDate")))
    providers = versions("Organization", "provider", provider_name=get(v, "$.name"))
    found = current(current(rows, patients, "patient"), providers, "provider")
    return found.select(
        "encounter_id", "encounter_version", F.col("encounter_from").alias("known_at"),
        "patient_id", "patient_version", "gender", "birth_date",
        "provider_id", "provider_version", "provider_name",
    )


def provider_scorecard(encounters: DataFrame) -> DataFrame:
    """Encounters, patients, inpatient stays and 30-day readmissions of each provider.

    ``encounters`` is the result of ``fact_encounter``.  A stay counts as followed by a
    readmission if the patient's next inpatient encounter, at any provider or none, starts
    within 30 days of its end.  Admissions and discharges of a patient are put in order
    once, so that no encounter meets all others.
    """
    c, start, end = F.col, F.unix_micros("start_datetime"), F.unix_micros("end_datetime")
    inpatient = encounters.where((c("encounter_class") == "IMP") & c("patient_id").isNotNull())
    stays = inpatient.where("start_datetime is not null and end_datetime >= start_datetime")
    admitted = inpatient.where("start_datetime is not null").select("patient_id", start.alias("at"), F.lit(1).alias("admissions"))
    left = stays.select(
        "patient_id", end.alias("at"), F.lit(0).alias("admissions"), "provider_id", (end - start).alias("length")
    )
    soon = Window.partitionBy("patient_id").orderBy("at").rangeBetween(0, READMITTED_WITHIN)
    own = (c("length") == 0).cast("int")  # a stay that ends as it starts would see itself
    followed = admitted.unionByName(left, allowMissingColumns=True).withColumn("later", F.sum("admissions").over(soon) - own)
    by_stay = followed.where("length is not null and provider_id is not null").groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("inpatient_stays"),
        (F.sum(c("length").cast("decimal(38,0)")).cast("double") / F.count(F.lit(1)) / 3.6e9).alias("mean_stay_hours"),
        F.count_if(c("later") > 0).alias("readmissions"),
    )
    by_provider = encounters.where("provider_id is not null").groupBy("provider_id").agg(
        F.max("provider_name").alias("provider_name"),
        F.count(F.lit(1)).alias("encounter_count"),
        F.count_distinct("patient_id").alias("patient_count"),
    )
    return by_provider.join(by_stay, "provider_id", "left").select(
        "provider_id", "provider_name", "encounter_count", "patient_count",
        F.coalesce("inpatient_stays", F.lit(0)).cast("long").alias("inpatient_stays"),
        "mean_stay_hours",
        F.coalesce("readmissions", F.lit(0)).cast("long").alias("readmissions"),
        (c("readmissions") / c("inpatient_stays")).alias("readmission_rate"),
    )


def condition_prevalence(staged: DataFrame, on_day: str = "2023-12-31") -> DataFrame:
    """Share of patients with each condition, by gender and age group on the day ``on_day``.

    ``population`` counts all patients of the group; unknown genders and ages are groups
    of their own.
    """
    day, born = F.lit(on_day).cast("date"), F.col("birth_date")
    birthday_to_come = F.date_format(day, "MMdd") < F.date_format(born, "MMdd")
    age = F.when(born <= day, F.year(day) - F.year(born) - birthday_to_come.cast("int"))
    patients = dim_patient(staged).select("patient_id", "gender", (F.floor(age / 10) * 10).cast("int").alias("age_group"))
    v = F.col("v")
    diagnosed = curate.staged_of_type(staged, "Condition").select(
        get(v, "$.code.coding[0].code").alias("condition_code"), reference_id(get(v, "$.subject.reference")).alias("patient_id")
    )
    having = diagnosed.where("condition_code is not null").distinct().join(patients, "patient_id")
    counted = having.groupBy("condition_code", "gender", "age_group").agg(F.count(F.lit(1)).alias("patients"))
    groups = patients.groupBy(F.col("gender").alias("_gender"), F.col("age_group").alias("_age")).agg(
        F.count(F.lit(1)).alias("population")
    )
    same = F.col("gender").eqNullSafe(F.col("_gender")) & F.col("age_group").eqNullSafe(F.col("_age"))
    return counted.join(groups, same).select(
        "condition_code", "gender", "age_group", "patients", "population", (F.col("patients") / F.col("population")).alias("prevalence")
    )
