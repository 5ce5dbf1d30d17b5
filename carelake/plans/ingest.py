"""Bundle ingest jobs: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds ``bundle_files`` (one row per landed file) and, for the
staged-resource jobs, ``fhir_resources``.  The bundle bodies are parsed once for
each state of the table into an ingest log (bad files plus every entry with its
rejection reason), written under the output root; every report reads that log,
so each body is parsed once however many reports run, and again when files arrive.

The staging tables are append-only: a load inserts only keys the table does
not hold yet, so loading the same files again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import ingest
from carelake.session import configure
from carelake.sources.bundles import read_bundle_table
from carelake.sources.tables import derived_table, location_for, read_table, write_parquet
from carelake.streaming.batch_table import KeyedTable


def bundle_files(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_bundle_table(spark, f"{base_dir.rstrip('/')}/bundle_files.parquet")


def ingest_location(spark: SparkSession, base_dir: str) -> str:
    return location_for(spark, "bundle_ingest", base_dir)


def ingest_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written ingest log for ``base_dir``, parsed anew when the bundle table has changed."""

    def parse() -> DataFrame:
        return ingest.ingest_log(ingest.parse_bundles(bundle_files(spark, base_dir)))

    configure(spark)
    return derived_table(spark, base_dir, ["bundle_files"], f"{ingest_location(spark, base_dir)}/ingest_log", parse)


def _entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.entries_of(ingest_log(spark, base_dir))


def supported_types(spark: SparkSession) -> DataFrame:
    """The supported resource types as a one-column table."""
    return spark.createDataFrame([(t,) for t in ingest.SUPPORTED_TYPES], "resource_type string")


def append_new_keys(candidates: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append the rows of ``candidates`` whose key is not yet in the table at ``path``; returns the whole table.

    Of the keys that the table holds, only those are read that the candidates' own may
    be among (see ``KeyLedger``).
    """
    stamped = candidates.withColumn("load_timestamp", F.current_timestamp())
    table = KeyedTable(path, stamped.schema, key, order_by=key[:-1])
    table.insert_new(stamped)
    return table.read(candidates.sparkSession)


# ---- staging ------------------------------------------------------------------


def stage_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the bundle files into the keyed staging table and return the table.

    The bad-file and rejected-entry reports and the per-type totals are written
    beside it from the same ingest log.
    """
    root = ingest_location(spark, base_dir)
    log = ingest_log(spark, base_dir)
    entries = ingest.entries_of(log)
    write_parquet(ingest.bad_files(log), f"{root}/bad_bundle_report")
    write_parquet(ingest.rejected_entries(entries), f"{root}/rejected_entries")
    write_parquet(ingest.load_totals(entries, supported_types(spark)), f"{root}/load_totals")
    staged = append_new_keys(ingest.staging_candidates(entries), f"{root}/staging", ["resource_type", "resource_id"])
    return staged.select(*ingest.STAGING_COLUMNS)


def register_staging_views(spark: SparkSession, staged: DataFrame, prefix: str = "staging_") -> list[str]:
    """One temporary view per supported type over the staging table, e.g. ``staging_claim``.

    Each view is a filter on the type, by which the table's merged files are ordered, so
    that queries on a view skip most rows of other types.  Returns the view names.
    """
    names = []
    for resource_type in ingest.SUPPORTED_TYPES:
        name = prefix + "".join("_" + c.lower() if c.isupper() else c for c in resource_type).lstrip("_")
        staged.where(F.col("resource_type") == F.lit(resource_type)).createOrReplaceTempView(name)
        names.append(name)
    return names


def bundle_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.bundle_resources(_entries(spark, base_dir))


def bad_bundle_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.bad_files(ingest_log(spark, base_dir))


def rejected_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.rejected_entries(_entries(spark, base_dir))


def load_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.load_totals(_entries(spark, base_dir), supported_types(spark))


def load_counts_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.load_counts_by_file(_entries(spark, base_dir))


def load_organization_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage Organization resources of hospital files; the id audits are written beside."""
    root = ingest_location(spark, base_dir)
    entries = _entries(spark, base_dir)
    write_parquet(ingest.id_occurrences(entries), f"{root}/id_occurrences")
    write_parquet(ingest.id_source_files(entries), f"{root}/id_source_files")
    staged = append_new_keys(ingest.organization_staging(entries), f"{root}/organization_staging", ["resource_id"])
    return staged.select("resource_id", "resource", "source_file")


def load_practitioner_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage Practitioner and PractitionerRole resources; the id audit is written beside."""
    root = ingest_location(spark, base_dir)
    entries = _entries(spark, base_dir)
    write_parquet(ingest.unique_ids_by_type(entries), f"{root}/unique_ids_by_type")
    staged = append_new_keys(
        ingest.practitioner_staging(entries), f"{root}/practitioner_staging", ["resource_type", "resource_id"]
    )
    return staged.select("resource_type", "resource_id", "resource", "source_file")


def id_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.id_occurrences(_entries(spark, base_dir))


def id_source_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.id_source_files(_entries(spark, base_dir))


def unique_ids_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.unique_ids_by_type(_entries(spark, base_dir))


def dedupe_staged_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicate ``fhir_resources`` and write the result; returns the written table."""
    configure(spark)
    staged = read_table(spark, base_dir, "fhir_resources")
    out = location_for(spark, "staged_resources", base_dir) + "/deduplicated"
    return write_parquet(ingest.dedupe_staged(staged), out)


def resource_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every version of the staged resources with its period; returns the written table."""
    configure(spark)
    history = ingest.resource_history(read_table(spark, base_dir, "fhir_resources"))
    return write_parquet(history, location_for(spark, "staged_resources", base_dir) + "/history")
