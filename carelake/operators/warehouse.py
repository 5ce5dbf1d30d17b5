"""Claims star schema: unnests, lookups, the claim-item fact and the dimensions.

The fact table fans out on purpose: each claim row meets every line of its
claim, every coding of every diagnosed condition and every insurance.  The
plan keeps the fan-out away from the shuffles:

* claim lines are joined to their encounters before they meet the claims;
* diagnoses are unnested and joined to conditions while there is still one
  row per claim diagnosis;
* the single multiplying shuffle join is the one on ``claim_id``; condition
  codings and insurances are unnested after it, inside the same task, and never
  shuffle;
* most of what shuffles is ids, which hardly compress, so they are packed until then.

Spark broadcasts organizations while they are small; otherwise it joins them by
shuffle, and adaptive execution splits the partition of an organization that holds
a large share of all claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import packed_id, unpacked_id, utc_date

FACT_COLUMNS = [
    "claim_id", "patient_id", "provider_id", "organization_id", "organization_name",
    "organization_type", "item_sequence", "item_type", "item_code", "item_description",
    "claim_type_info", "condition_id", "code", "code_system", "codings", "code_text",
    "category", "category_code", "category_codings", "diagnosis_text",
    "service_start_date", "service_end_date", "net_value", "net_currency",
    "diagnosis_code", "diagnosis_sequence", "encounter_id", "encounter_type",
    "claim_total_value", "item_count", "coverage",
]
DETAIL_COLUMNS = FACT_COLUMNS[:-1]
CONDITION_COLUMNS = [
    "condition_id", "code", "code_system", "codings", "code_text",
    "category", "category_code", "category_codings",
]


def _organizations_for_join(organizations: DataFrame) -> DataFrame:
    return organizations.select(
        "organization_id", "organization_name", "organization_type"
    ).where(F.col("organization_id").isNotNull())


def claim_diagnoses(claims: DataFrame) -> DataFrame:
    """One row per diagnosis element of each claim row; empty lists give none."""
    return claims.select(
        "claim_id", F.explode("diagnoses").alias("d")
    ).select(
        "claim_id",
        F.col("d.diagnosis").alias("diagnosis_code"),
        F.col("d.sequence").alias("diagnosis_sequence"),
    )


def claim_insurances(claims: DataFrame) -> DataFrame:
    """One row per insurance of each claim row; no insurance gives one NULL row."""
    return claims.select(
        "claim_id", F.explode_outer("all_insurances").alias("i")
    ).select("claim_id", F.col("i.coverage").alias("coverage"))


def _claim_diagnosis_rows(claims: DataFrame, extra: list[str]) -> DataFrame:
    return claims.select(
        "claim_id", *extra, F.explode_outer("diagnoses").alias("d")
    ).select(
        "claim_id",
        *extra,
        F.col("d.diagnosis").alias("diagnosis_code"),
        F.col("d.sequence").alias("diagnosis_sequence"),
    )


def _with_conditions(diagnosis_rows: DataFrame, conditions: DataFrame) -> DataFrame:
    cond = conditions.select(*CONDITION_COLUMNS).where(F.col("condition_id").isNotNull())
    return diagnosis_rows.join(
        cond, diagnosis_rows["diagnosis_code"] == cond["condition_id"], "left"
    )


def claim_conditions(claims: DataFrame, conditions: DataFrame) -> DataFrame:
    """Claim diagnoses beside their condition rows; claims without diagnoses keep one row."""
    rows = _with_conditions(_claim_diagnosis_rows(claims, []), conditions)
    return rows.select("claim_id", "diagnosis_code", "diagnosis_sequence", *CONDITION_COLUMNS)


def _explode_codings(df: DataFrame) -> DataFrame:
    return df.withColumn("_coding", F.explode_outer("codings")).withColumn(
        "diagnosis_text", F.col("_coding.display")
    ).drop("_coding")


def claim_condition_codings(claims: DataFrame, conditions: DataFrame) -> DataFrame:
    """claim_conditions with each condition's codings unnested into ``diagnosis_text``."""
    return _explode_codings(claim_conditions(claims, conditions))


def _lines_with_encounters(claim_items: DataFrame, encounters: DataFrame) -> DataFrame:
    items = claim_items.select(
        "claim_id", "item_sequence", "item_type", "item_code",
        F.col("item_display").alias("item_description"),
        utc_date(F.col("service_start")).alias("service_start_date"),
        utc_date(F.col("service_end")).alias("service_end_date"),
        "net_value", "net_currency",
        F.col("encounter").alias("encounter_id"),
    )
    enc = encounters.select(
        F.col("encounter_id").alias("_enc_id"),
        F.col("encounter_class").alias("encounter_type"),
    ).where(F.col("_enc_id").isNotNull())
    return items.join(enc, items["encounter_id"] == enc["_enc_id"], "left").drop("_enc_id")


def claim_item_lookup(
    claims: DataFrame, organizations: DataFrame, claim_items: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Claims with provider organization, claim lines and line encounters attached."""
    head = claims.select(
        "claim_id", "patient_id",
        F.col("provider_reference_id").alias("provider_id"),
        F.col("total_value").alias("claim_total_value"),
    )
    orgs = _organizations_for_join(organizations)
    head = head.join(orgs, head["provider_id"] == orgs["organization_id"], "left")
    lines = _lines_with_encounters(claim_items, encounters).withColumnRenamed(
        "claim_id", "_line_claim_id"
    )
    joined = head.join(lines, head["claim_id"] == lines["_line_claim_id"], "left")
    return joined.select(
        "claim_id", "patient_id", "provider_id", "organization_id", "organization_name",
        "organization_type", "item_sequence", "item_code", "item_description", "net_value",
        "encounter_id", "encounter_type", "claim_total_value",
    )


def _packed(df: DataFrame, *ids: str) -> DataFrame:
    return df.withColumns({name: packed_id(F.col(name)) for name in ids})


def _unpacked(df: DataFrame, *ids: str) -> DataFrame:
    return df.withColumns({name: unpacked_id(F.col(name)) for name in ids})


def _detail_rows(
    claims: DataFrame,
    organizations: DataFrame,
    claim_items: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    keep_insurances: bool,
) -> DataFrame:
    extra = ["patient_id", "provider_reference_id", "claim_type_info", "total_value"]
    if keep_insurances:
        extra.append("all_insurances")
    diag = _packed(_claim_diagnosis_rows(claims, extra), "claim_id", "patient_id", "provider_reference_id", "diagnosis_code")
    diag = _with_conditions(diag, _packed(conditions, "condition_id"))
    orgs = _organizations_for_join(_packed(organizations, "organization_id"))
    diag = diag.join(orgs, diag["provider_reference_id"] == orgs["organization_id"], "left")
    lines = _lines_with_encounters(
        _packed(claim_items, "claim_id", "encounter"), _packed(encounters, "encounter_id")
    ).withColumnRenamed("claim_id", "_line_claim_id")
    joined = _unpacked(
        diag.join(lines, diag["claim_id"] == lines["_line_claim_id"], "left"),
        "claim_id", "patient_id", "provider_reference_id", "diagnosis_code", "encounter_id",
    )
    # A row that was found has the id by which it was looked up.
    found = {"organization_id": "provider_reference_id", "condition_id": "diagnosis_code"}
    rows = _explode_codings(
        joined.withColumns({name: F.when(F.col(name).isNotNull(), F.col(key)) for name, key in found.items()})
    )
    return rows.select(
        "claim_id", "patient_id",
        F.col("provider_reference_id").alias("provider_id"),
        "organization_id", "organization_name", "organization_type",
        "item_sequence", "item_type", "item_code", "item_description", "claim_type_info",
        *CONDITION_COLUMNS, "diagnosis_text",
        "service_start_date", "service_end_date",
        "net_value", "net_currency", "diagnosis_code", "diagnosis_sequence",
        "encounter_id", "encounter_type",
        F.col("total_value").alias("claim_total_value"),
        F.lit(1).alias("item_count"),
        *(["all_insurances"] if keep_insurances else []),
    )


def claim_item_detail(
    claims: DataFrame,
    organizations: DataFrame,
    claim_items: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
) -> DataFrame:
    """The fact table without the insurance unnest (30 columns)."""
    return _detail_rows(claims, organizations, claim_items, encounters, conditions, False)


def fact_claim_item(
    claims: DataFrame,
    organizations: DataFrame,
    claim_items: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
) -> DataFrame:
    """The 31-column claim-item fact, fanned out over lines, diagnosis codings and insurances."""
    rows = _detail_rows(claims, organizations, claim_items, encounters, conditions, True)
    rows = rows.withColumn("_ins", F.explode_outer("all_insurances"))
    return rows.select(*DETAIL_COLUMNS, F.col("_ins.coverage").alias("coverage"))


def claims_with_diagnosis(detail: DataFrame) -> DataFrame:
    """Detail rows that carry a diagnosis."""
    return detail.where(F.col("diagnosis_code").isNotNull()).select(*LISTING_COLUMNS)


def claims_without_diagnosis(detail: DataFrame, require_no_item: bool = True) -> DataFrame:
    """Detail rows without a diagnosis (and, by default, without an item description)."""
    cond = F.col("diagnosis_code").isNull()
    if require_no_item:
        cond = cond & F.col("item_description").isNull()
    return detail.where(cond).select(*LISTING_COLUMNS)


LISTING_COLUMNS = [
    "claim_id", "item_sequence", "item_code", "item_description", "diagnosis_code",
    "diagnosis_sequence", "condition_id", "diagnosis_text", "net_value", "claim_total_value",
]


# ---- integrity ----------------------------------------------------------------


def broken_references(
    claims: DataFrame,
    claim_items: DataFrame,
    organizations: DataFrame,
    conditions: DataFrame,
    encounters: DataFrame,
) -> DataFrame:
    """Ids that a claim or claim line refers to but the target table does not hold.

    One row per link and id, with the number of references; NULL refers to
    nothing.  References are counted before they meet the target's ids, so an id
    that very many rows refer to is one row in the join.
    """
    diagnoses = claims.select(F.explode("diagnoses.diagnosis").alias("diagnosis"))
    links = [
        ("claim_provider", claims["provider_reference_id"], claims, organizations["organization_id"], organizations),
        ("claim_diagnosis", diagnoses["diagnosis"], diagnoses, conditions["condition_id"], conditions),
        ("item_claim", claim_items["claim_id"], claim_items, claims["claim_id"], claims),
        ("item_encounter", claim_items["encounter"], claim_items, encounters["encounter_id"], encounters),
    ]
    found = None
    for link, reference, rows, target, table in links:
        referred = rows.select(reference.alias("reference_id")).where("reference_id is not null")
        counted = referred.groupBy("reference_id").agg(F.count(F.lit(1)).alias("reference_count"))
        known = table.select(target.alias("reference_id")).distinct()
        broken = counted.join(known, "reference_id", "left_anti").select(
            F.lit(link).alias("link"), "reference_id", "reference_count"
        )
        found = broken if found is None else found.unionByName(broken)
    return found


# ---- dimensions -------------------------------------------------------------


def dim_organizations(organizations: DataFrame) -> DataFrame:
    """Distinct organization rows; an id with conflicting values appears once per variant."""
    return organizations.select(
        "organization_id", "organization_name", "organization_type", "active"
    ).distinct()


def dim_diagnosis(claims: DataFrame) -> DataFrame:
    """Distinct diagnosis references (condition ids) used by claims."""
    return claims.select(F.explode("diagnoses.diagnosis").alias("diagnosis_code")).distinct()


def dim_item_code(claim_items: DataFrame) -> DataFrame:
    """Distinct (code, description, code system) of claim lines."""
    return claim_items.select(
        "item_code",
        F.col("item_display").alias("item_description"),
        F.col("item_system").alias("item_code_system"),
    ).distinct()


def dim_encounter(encounters: DataFrame) -> DataFrame:
    """Distinct encounter rows."""
    return encounters.select(
        "encounter_id", "encounter_class", "start_datetime", "end_datetime", "patient_id"
    ).distinct()


def _joined_count(fact: DataFrame, dim: DataFrame, keys: list[str]) -> DataFrame:
    """Row count of ``fact LEFT JOIN dim ON keys`` without building the join.

    Each fact row contributes the number of dimension rows with its key, or 1
    when there is none (NULL keys match nothing).  Both sides are reduced to
    one row per key first, so the shuffle carries key counts, not rows.
    """
    fact_keys = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    dim_keys = dim.groupBy(*[F.col(k).alias(f"_d_{k}") for k in keys]).agg(
        F.count(F.lit(1)).alias("_m")
    )
    cond = None
    for k in keys:
        c = fact_keys[k] == dim_keys[f"_d_{k}"]
        cond = c if cond is None else cond & c
    joined = fact_keys.join(dim_keys, cond, "left")
    return joined.agg(F.sum(F.col("_n") * F.coalesce(F.col("_m"), F.lit(1))).alias("n"))


def fact_reconciliation(
    fact: DataFrame, dim_orgs: DataFrame, dim_items: DataFrame, dim_enc: DataFrame
) -> DataFrame:
    """Fact row count, and row counts after joining back to three dimensions."""
    total = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    orgs = _joined_count(fact, dim_orgs, ["organization_id"]).withColumnRenamed(
        "n", "with_organizations"
    )
    items = _joined_count(
        fact, dim_items, ["item_code", "item_description"]
    ).withColumnRenamed("n", "with_item_codes")
    enc = _joined_count(fact, dim_enc, ["encounter_id"]).withColumnRenamed(
        "n", "with_encounters"
    )
    metrics = (
        total.select(F.lit("fact_rows").alias("metric"), F.col("fact_rows").alias("n"))
        .unionByName(orgs.select(F.lit("with_organizations").alias("metric"), F.col("with_organizations").alias("n")))
        .unionByName(items.select(F.lit("with_item_codes").alias("metric"), F.col("with_item_codes").alias("n")))
        .unionByName(enc.select(F.lit("with_encounters").alias("metric"), F.col("with_encounters").alias("n")))
    )
    names = ["fact_rows", "with_organizations", "with_item_codes", "with_encounters"]
    return metrics.agg(
        *[
            F.coalesce(F.max(F.when(F.col("metric") == name, F.col("n"))), F.lit(0))
            .cast("bigint")
            .alias(name)
            for name in names
        ]
    )
