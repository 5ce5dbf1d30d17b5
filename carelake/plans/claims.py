"""Claims warehouse jobs: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds the curated input tables (claims, organizations,
claim_items, encounters, conditions) as Parquet.  The fact table is written once
for each state of the inputs and every report reads the written table, so the
fan-out is computed once and reports scan only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import reports, warehouse
from carelake.plans.warehouse_versions import ClaimsWarehouse
from carelake.session import configure
from carelake.sources.tables import derived_table, location_for, read_table, write_parquet

WAREHOUSE_INPUTS = ("claims", "organizations", "claim_items", "encounters", "conditions")


def warehouse_inputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    configure(spark)
    return {name: read_table(spark, base_dir, name) for name in WAREHOUSE_INPUTS}


def _build_fact(t: dict[str, DataFrame]) -> DataFrame:
    return warehouse.fact_claim_item(
        t["claims"], t["organizations"], t["claim_items"], t["encounters"], t["conditions"]
    )


def warehouse_location(spark: SparkSession, base_dir: str) -> str:
    return location_for(spark, "claims_warehouse", base_dir)


def fact_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written fact table for ``base_dir``, rebuilt when an input table has changed."""
    path = f"{warehouse_location(spark, base_dir)}/fact_claim_item"
    return derived_table(
        spark, base_dir, WAREHOUSE_INPUTS, path, lambda: _build_fact(warehouse_inputs(spark, base_dir))
    )


def claims_warehouse(spark: SparkSession, base_dir: str) -> ClaimsWarehouse:
    """The published warehouse of the tables in ``base_dir``."""
    return ClaimsWarehouse(spark, warehouse_location(spark, base_dir))


def build_claims_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the star schema (four dimensions and the fact), publish it in one step and return the fact."""
    return claims_warehouse(spark, base_dir).build(warehouse_inputs(spark, base_dir))


def refresh_claims_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the published star schema up to date, joining only the claims that changed.

    Returns the fact with a column ``change`` ('new', 'changed' or 'same', by claim).
    """
    return claims_warehouse(spark, base_dir).refresh(warehouse_inputs(spark, base_dir))


def _dimension(spark: SparkSession, base_dir: str, name: str, df: DataFrame) -> DataFrame:
    return write_parquet(df, f"{warehouse_location(spark, base_dir)}/{name}")


def broken_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids that claims and claim lines refer to but no table holds."""
    t = warehouse_inputs(spark, base_dir)
    return warehouse.broken_references(
        t["claims"], t["claim_items"], t["organizations"], t["conditions"], t["encounters"]
    )


def provider_cost_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average claim cost per provider and month, beside the month before and all providers."""
    return reports.provider_cost_trends(warehouse_inputs(spark, base_dir)["claims"])


# ---- unnests, lookups and listings ------------------------------------------


def claim_diagnoses(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.claim_diagnoses(warehouse_inputs(spark, base_dir)["claims"])


def claim_insurances(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.claim_insurances(warehouse_inputs(spark, base_dir)["claims"])


def claim_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = warehouse_inputs(spark, base_dir)
    return warehouse.claim_conditions(t["claims"], t["conditions"])


def claim_condition_codings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = warehouse_inputs(spark, base_dir)
    return warehouse.claim_condition_codings(t["claims"], t["conditions"])


def claim_item_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = warehouse_inputs(spark, base_dir)
    return warehouse.claim_item_lookup(
        t["claims"], t["organizations"], t["claim_items"], t["encounters"]
    )


def claim_item_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    t = warehouse_inputs(spark, base_dir)
    return warehouse.claim_item_detail(
        t["claims"], t["organizations"], t["claim_items"], t["encounters"], t["conditions"]
    )


def fact_claim_item(spark: SparkSession, base_dir: str) -> DataFrame:
    return fact_table(spark, base_dir)


def claims_with_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.claims_with_diagnosis(claim_item_detail(spark, base_dir))


def claims_without_diagnosis(
    spark: SparkSession, base_dir: str, require_no_item: bool = True
) -> DataFrame:
    return warehouse.claims_without_diagnosis(claim_item_detail(spark, base_dir), require_no_item)


# ---- dimensions ----------------------------------------------------------------


def dim_organizations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = warehouse_inputs(spark, base_dir)
    return _dimension(spark, base_dir, "dim_organizations", warehouse.dim_organizations(t["organizations"]))


def dim_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    t = warehouse_inputs(spark, base_dir)
    return _dimension(spark, base_dir, "dim_diagnosis", warehouse.dim_diagnosis(t["claims"]))


def dim_item_code(spark: SparkSession, base_dir: str) -> DataFrame:
    t = warehouse_inputs(spark, base_dir)
    return _dimension(spark, base_dir, "dim_item_code", warehouse.dim_item_code(t["claim_items"]))


def dim_encounter(spark: SparkSession, base_dir: str) -> DataFrame:
    t = warehouse_inputs(spark, base_dir)
    return _dimension(spark, base_dir, "dim_encounter", warehouse.dim_encounter(t["encounters"]))


def fact_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = warehouse_inputs(spark, base_dir)
    return warehouse.fact_reconciliation(
        fact_table(spark, base_dir),
        warehouse.dim_organizations(t["organizations"]),
        warehouse.dim_item_code(t["claim_items"]),
        warehouse.dim_encounter(t["encounters"]),
    )


# ---- reports over the written fact -----------------------------------------------


def top_organizations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_organizations(fact_table(spark, base_dir))


def top_organizations_per_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_organizations_per_claim(fact_table(spark, base_dir))


def top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_items(fact_table(spark, base_dir))


def totals_by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.totals_by_item(fact_table(spark, base_dir))


def totals_by_item_organization(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.totals_by_item_organization(fact_table(spark, base_dir))


def totals_by_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.totals_by_coverage(fact_table(spark, base_dir))


def encounters_by_organization(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.encounters_by_organization(fact_table(spark, base_dir))


def claims_by_facility_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.claims_by_facility_type(fact_table(spark, base_dir))


def approx_patients_by_organization(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_patients_by_organization(fact_table(spark, base_dir))


def approx_claim_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_claim_value_quantiles(warehouse_inputs(spark, base_dir)["claims"])
