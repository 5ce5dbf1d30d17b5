"""Which claims of the fact table have changed, found without building the fact.

A claim's fact rows follow from its own rows, its provider's, its lines and their
encounters, and the conditions it names.  Each of these rows is hashed, with what it
refers to, and a claim's fingerprint is the sum over its hashes.  Sums don't depend on
the order of rows, and repeated rows count each time, as they do in the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.warehouse import CONDITION_COLUMNS, FACT_COLUMNS

NEW, SAME, CHANGED, GONE = "new", "same", "changed", "gone"


def _row_hash(*columns: Column) -> Column:
    """Hash of a row's values.  Where the nulls are counts too, as hashing skips them."""
    nulls = F.concat(*(F.when(column.isNull(), "0").otherwise("1") for column in columns))
    return F.xxhash64(nulls, *columns)


def _hash_sum(column: str) -> Column:
    return F.sum(F.col(column).cast("decimal(20,0)"))


def _by_key(df: DataFrame, key: str, columns: list[Column], name: str) -> DataFrame:
    """One row per ``key`` with the summed hashes of its rows as ``name``."""
    hashed = df.where(F.col(key).isNotNull()).select(F.col(key).alias(f"_{key}"), _row_hash(*columns).alias("_hash"))
    return hashed.groupBy(f"_{key}").agg(_hash_sum("_hash").alias(name))


def claim_fingerprints(
    claims: DataFrame, organizations: DataFrame, claim_items: DataFrame, encounters: DataFrame, conditions: DataFrame
) -> DataFrame:
    """``claim_id, fingerprint`` of every claim; equal fingerprints mean equal fact rows."""
    c = F.col
    providers = _by_key(organizations, "organization_id", [c("organization_name"), c("organization_type")], "provider")
    visits = _by_key(encounters, "encounter_id", [c("encounter_class")], "visit")
    texts = [F.to_json(name) if name in ("codings", "category_codings") else c(name) for name in CONDITION_COLUMNS]
    found = _by_key(conditions, "condition_id", texts, "condition")

    # Rows are hashed before they are joined, so that only their ids and hashes shuffle.
    own = ["patient_id", "provider_reference_id", "claim_type_info", "total_value"]
    lists = [F.to_json("diagnoses"), F.to_json("all_insurances")]
    claim = claims.select("claim_id", "provider_reference_id", _row_hash(F.lit("claim"), *map(c, own), *lists).alias("own"))
    heads = claim.join(providers, c("provider_reference_id") == c("_organization_id"), "left").select(
        "claim_id", F.lit(1).alias("claims"), _row_hash(c("own"), c("provider")).alias("part")
    )
    named = claims.select("claim_id", F.explode(F.array_distinct("diagnoses.diagnosis")).alias("diagnosis"))
    diagnoses = named.join(found, c("diagnosis") == c("_condition_id")).select(
        "claim_id", F.lit(0).alias("claims"), _row_hash(F.lit("diagnosis"), c("condition")).alias("part")
    )
    line = ["item_sequence", "item_type", "item_code", "item_display", "service_start", "service_end", "net_value", "net_currency"]
    item = claim_items.select("claim_id", "encounter", _row_hash(F.lit("line"), *map(c, line), c("encounter")).alias("own"))
    lines = item.join(visits, c("encounter") == c("_encounter_id"), "left").select(
        "claim_id", F.lit(0).alias("claims"), _row_hash(c("own"), c("visit")).alias("part")
    )
    parts = reduce(DataFrame.unionByName, [heads, diagnoses, lines])
    summed = parts.groupBy("claim_id").agg(F.sum("claims").alias("claims"), _hash_sum("part").alias("fingerprint"))
    return summed.where("claims > 0").select("claim_id", "fingerprint")


def touched_claims(before: DataFrame, now: DataFrame) -> DataFrame:
    """``claim_id, was_known, is_known`` of the claims whose fingerprints differ between two states."""
    old, new = before.withColumnRenamed("fingerprint", "old"), now.withColumnRenamed("fingerprint", "new")
    both = old.join(new, "claim_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select("claim_id", F.col("old").isNotNull().alias("was_known"), F.col("new").isNotNull().alias("is_known"))


def _contents(fact: DataFrame, name: str) -> DataFrame:
    values = [F.to_json(column) if column.endswith("codings") else F.col(column) for column in FACT_COLUMNS]
    return fact.select("claim_id", _row_hash(*values).alias("_hash")).groupBy("claim_id").agg(_hash_sum("_hash").alias(name))


def changes(touched: DataFrame, old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """``claim_id, change`` of the touched claims, by their fact rows before and now.

    A touched claim can still have the same fact rows, for example when a list only
    changed its order.
    """
    compared = touched.join(_contents(old_rows, "old"), "claim_id", "left").join(_contents(new_rows, "new"), "claim_id", "left")
    change = (
        F.when(~F.col("is_known"), GONE)
        .when(~F.col("was_known"), NEW)
        .when(F.col("old").eqNullSafe(F.col("new")), SAME)
        .otherwise(CHANGED)
    )
    return compared.select("claim_id", change.alias("change"))
