"""Cost and activity reports over the claim-item fact table.

By default the sums run over the fanned-out fact exactly as the warehouse
defines it: a claim's total counts once per fact row (line x diagnosis coding
x insurance).  The ``*_per_claim`` reports count each claim once per group.

Money is summed as exact decimals and rounded half up at the end, so totals do
not depend on partitioning.  Every grouped report aggregates map-side first;
a hot group (one organization may hold a tenth of all claims) is reduced to one
partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import exact_money, money_total


def totals_by(fact: DataFrame, *keys: str) -> DataFrame:
    """Sum of ``claim_total_value`` over fact rows per group (NULL is a group)."""
    return fact.groupBy(*keys).agg(money_total(F.col("claim_total_value")).alias("total_claims"))


def largest_first(report: DataFrame, value: str) -> DataFrame:
    """``report`` by descending ``value`` (NULL last), ties by its other columns."""
    names = [F.col(c).asc_nulls_last() for c in report.columns if c != value]
    return report.orderBy(F.col(value).desc_nulls_last(), *names)


def top_k(
    df: DataFrame, value: str, name: str, k: int = 5, rank_col: str = "rank"
) -> DataFrame:
    """The ``k`` rows with the largest ``value`` (NULL last), ties by ``name`` ascending.

    The limit runs as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so only ``k`` x partitions rows move.
    """
    order: list[Column] = [F.col(value).desc_nulls_last(), F.col(name).asc_nulls_last()]
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, name, value)


def preview(df: DataFrame, order_by: str | list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by``, for inspection (a fixed order, so repeatable)."""
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)


def top_organizations(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` organization names with the largest fan-out claim totals."""
    return top_k(totals_by(fact, "organization_name"), "total_claims", "organization_name", k)


def top_items(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` item descriptions with the largest fan-out claim totals."""
    return top_k(totals_by(fact, "item_description"), "total_claims", "item_description", k)


def totals_by_item(fact: DataFrame) -> DataFrame:
    return totals_by(fact, "item_description")


def totals_by_item_organization(fact: DataFrame) -> DataFrame:
    """Largest total first, ties by name."""
    return largest_first(totals_by(fact, "item_description", "organization_name"), "total_claims")


def totals_by_coverage(fact: DataFrame) -> DataFrame:
    """Largest total first, ties by name."""
    return largest_first(totals_by(fact, "coverage"), "total_claims")


def encounters_by_organization(fact: DataFrame) -> DataFrame:
    """Non-NULL encounter ids per organization name, not distinct (fan-out counts), largest first."""
    counts = fact.groupBy("organization_name").agg(
        F.count("encounter_id").cast("bigint").alias("encounter_count")
    )
    return largest_first(counts, "encounter_count")


def _distinct_claims(fact: DataFrame, *keys: str) -> DataFrame:
    """One row per (keys, claim_id) with that claim's total.

    A claim's total is equal on all its rows, so any row's value will do;
    ``max`` keeps the reduction a cheap map-side partial aggregate.
    """
    return fact.groupBy(*keys, "claim_id").agg(
        F.max(exact_money(F.col("claim_total_value"))).alias("_total")
    )


def top_organizations_per_claim(fact: DataFrame, k: int = 5) -> DataFrame:
    """Top organization names when each claim counts once per name."""
    per_claim = _distinct_claims(fact, "organization_name")
    totals = per_claim.groupBy("organization_name").agg(
        F.round(F.sum("_total"), 2).cast("double").alias("total_claims")
    )
    return top_k(totals, "total_claims", "organization_name", k)


def claims_by_facility_type(fact: DataFrame) -> DataFrame:
    """Distinct claims and their value per (organization name, encounter type)."""
    per_claim = _distinct_claims(fact, "organization_name", "encounter_type")
    return per_claim.groupBy("organization_name", "encounter_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("claim_count"),
        F.round(F.sum("_total"), 2).cast("double").alias("total_value"),
    )


def approx_patients_by_organization(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per organization name.

    The sketch keeps a fixed-size state per group, so this stays cheap however
    many fact rows an organization has.
    """
    return fact.groupBy("organization_name").agg(
        F.approx_count_distinct("patient_id", rsd).cast("bigint").alias("patients")
    )


def approx_claim_value_quantiles(claims: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of claim totals per claim type, over distinct claims.

    Repeated claim rows are copies, so one row per ``claim_id`` is kept first.
    ``percentile_approx`` returns actual values with rank error <= n / accuracy.
    """
    distinct = claims.groupBy("claim_id").agg(
        F.first("claim_type_info").alias("claim_type_info"),
        F.first("total_value").alias("total_value"),
    )
    q = F.percentile_approx("total_value", [0.5, 0.9, 0.99], accuracy)
    return (
        distinct.where(F.col("total_value").isNotNull())
        .groupBy("claim_type_info")
        .agg(q.alias("_q"))
        .select(
            "claim_type_info",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def provider_cost_trends(claims: DataFrame) -> DataFrame:
    """Claim costs per provider and month, with the month before and the spread of all providers.

    Repeated claims count once; claims without provider, date or total do not
    count.  ``previous_mean_value`` is the provider's mean in the calendar month
    just before, ``month_mean_value`` the mean over all claims of the month, and
    ``provider_spread`` the population standard deviation of the providers' means.
    """
    once = claims.groupBy("claim_id").agg(
        F.min(F.struct("provider_reference_id", "created", "total_value")).alias("c")
    )
    counted = once.select(
        F.col("c.provider_reference_id").alias("provider_id"),
        F.trunc(F.col("c.created"), "month").alias("month"),
        exact_money(F.col("c.total_value")).alias("value"),
    ).where("provider_id is not null and month is not null and value is not null")
    exact = counted.groupBy("provider_id", "month").agg(
        F.count(F.lit(1)).alias("claim_count"), F.sum("value").alias("total")
    )
    each = exact.withColumn("mean_value", F.col("total").cast("double") / F.col("claim_count"))
    by_provider = Window.partitionBy("provider_id").orderBy("month")
    is_next = F.lag("month").over(by_provider) == F.add_months("month", -1)
    beside = each.withColumn("previous_mean_value", F.when(is_next, F.lag("mean_value").over(by_provider)))
    months = each.groupBy("month").agg(
        (F.sum("total").cast("double") / F.sum("claim_count")).alias("month_mean_value"),
        F.stddev_pop("mean_value").alias("provider_spread"),
    )
    return beside.join(months, "month").select(
        "provider_id", "month", "claim_count", F.col("total").cast("double").alias("total_value"),
        "mean_value", "previous_mean_value", "month_mean_value", "provider_spread",
    )
