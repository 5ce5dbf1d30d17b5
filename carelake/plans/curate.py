"""Curation jobs: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds ``fhir_resources``, the staged-resource table, which is deduplicated
and parsed once for all jobs.  Each job
writes a new build of its curated table under the output root and returns the
written table, so downstream jobs read compact, typed Parquet instead of
re-parsing JSON.  ``resources_to_top_organizations`` runs the whole claims
chain: five curated tables, the fact table and the top-organizations report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from carelake.operators import curate, encounters, reports, warehouse
from carelake.plans import ingest
from carelake.session import configure
from carelake.sources.tables import derived_table, location_for, read_table, write_parquet


def curated_location(spark: SparkSession, base_dir: str) -> str:
    return location_for(spark, "curated", base_dir)


def staged_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first copy of each staged resource, parsed, in a folder per type.

    Written once for each state of the input; no job after it sorts or shuffles
    whole resources.
    """
    configure(spark)
    return derived_table(
        spark,
        base_dir,
        ["fhir_resources"],
        f"{curated_location(spark, base_dir)}/resources",
        lambda: curate.parsed_resources(read_table(spark, base_dir, "fhir_resources")),
        ["resource_type"],
    )


def _curate(
    spark: SparkSession, base_dir: str, name: str, op: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return write_parquet(op(staged_resources(spark, base_dir)), f"{curated_location(spark, base_dir)}/{name}")


def curate_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return _curate(spark, base_dir, "claims", curate.curate_claims)


def curate_claim_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return _curate(spark, base_dir, "claim_items", curate.curate_claim_items)


def curate_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _curate(spark, base_dir, "conditions", curate.curate_conditions)


def curate_organizations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _curate(spark, base_dir, "organizations", curate.curate_organizations)


def curate_encounters(spark: SparkSession, base_dir: str) -> DataFrame:
    return _curate(spark, base_dir, "encounters", curate.curate_encounters)


def curate_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _curate(spark, base_dir, "observations", curate.curate_observations)


def curate_eob_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rejected items first, then the accepted ones; return the accepted table.

    The items are parsed and checked once; both tables are written from that
    result, kept on the executors (memory, then disk) between the two writes.
    A lost executor's share is recomputed from the staged input.
    """
    root = curated_location(spark, base_dir)
    items = curate.eob_items_with_reason(staged_resources(spark, base_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(curate.rejected_items(items), f"{root}/eob_item_rejects")
        return write_parquet(curate.accepted_items(items), f"{root}/eob_items")
    finally:
        items.unpersist()


def eob_item_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return curate.eob_item_rejects(staged_resources(spark, base_dir))


def curate_eob_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return _curate(spark, base_dir, "eob_coverage", curate.curate_eob_coverage)


def coverage_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return curate.coverage_count(staged_resources(spark, base_dir))


def coverage_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return curate.coverage_stats(curate.coverage_count(staged_resources(spark, base_dir)))


def eob_item_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed EOB item totals per product, payor and currency, from the staged resources."""
    return curate.eob_item_totals(staged_resources(spark, base_dir))


def resources_to_top_organizations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Staged resources -> five curated tables -> fact table -> top ``k`` organizations by claim total."""
    root = curated_location(spark, base_dir)
    orgs = curate_organizations(spark, base_dir)
    claims = curate_claims(spark, base_dir)
    items = curate_claim_items(spark, base_dir)
    visits = curate_encounters(spark, base_dir)
    conditions = curate_conditions(spark, base_dir)
    fact = write_parquet(
        warehouse.fact_claim_item(claims, orgs, items, visits, conditions), f"{root}/fact_claim_item"
    )
    return write_parquet(reports.top_organizations(fact, k), f"{root}/top_organizations")


def bundles_to_encounter_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the bundle files and build the encounter star schema; returns the fact table.

    Four dimension tables (patients, providers, encounters, diagnoses) and the fact
    are written, each as a new build that takes the place of the earlier one.
    """
    root = location_for(spark, "encounter_star", base_dir)
    staged = write_parquet(curate.parse_unique(ingest.stage_bundles(spark, base_dir)), f"{root}/resources", ["resource_type"])
    patients = write_parquet(encounters.dim_patient(staged), f"{root}/dim_patient")
    providers = write_parquet(encounters.dim_provider(staged), f"{root}/dim_provider")
    write_parquet(curate.curate_encounters(staged), f"{root}/dim_encounter")
    claims, items = curate.curate_claims(staged), curate.curate_claim_items(staged)
    diagnoses = encounters.encounter_diagnoses(claims, items, curate.curate_conditions(staged))
    diagnoses = write_parquet(diagnoses, f"{root}/dim_diagnosis")
    return write_parquet(encounters.fact_encounter(staged, patients, providers, diagnoses), f"{root}/fact_encounter")


def provider_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity, stays and readmissions per provider, from the bundle files."""
    return encounters.provider_scorecard(bundles_to_encounter_star(spark, base_dir))


def encounters_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encounters with the patient and provider data that were on file when they were loaded."""
    return encounters.encounters_as_known(ingest.resource_history(spark, base_dir))


def condition_prevalence(spark: SparkSession, base_dir: str, on_day: str = "2023-12-31") -> DataFrame:
    """Share of patients with each condition by gender and age group."""
    return encounters.condition_prevalence(staged_resources(spark, base_dir), on_day)
