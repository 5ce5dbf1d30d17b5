"""FHIR bundle ingest: file checks, entry explode, first-write-wins staging and audits.

A bundle file is one row ``(file_name, arrived_at, body)``.  The body is parsed
once, in the JVM, into a variant, and must be exactly one JSON document.  Entries,
their ``resource`` and its ``resourceType`` and ``id`` are read from that variant, so
their JSON types can be checked: a resource must be an object, an id a string.

Everything downstream is plain DataFrame work: a file report, an entry table
with a rejection reason per entry, and a staging step that keeps the earliest
write of each ``(resource_type, resource_id)`` by ``(arrived_at, file_name,
entry_position)``.  The winner is picked with a grouped ``min_by``, which
combines partially before the shuffle, so a key repeated in a third of all
files still costs one small record per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from carelake.functions.variants import is_object, json_document, large_document_list, node

# The resource types the staging table accepts, compared exactly.
SUPPORTED_TYPES = (
    "Practitioner",
    "PractitionerRole",
    "Patient",
    "Encounter",
    "Observation",
    "Condition",
    "Claim",
    "DiagnosticReport",
    "DocumentReference",
    "ExplanationOfBenefit",
    "CarePlan",
    "Immunization",
    "Device",
    "SupplyDelivery",
    "Medication",
    "MedicationRequest",
    "MedicationAdministration",
    "ImagingStudy",
    "Procedure",
    "Organization",
    "Provenance",
    "CareTeam",
    "AllergyIntolerance",
)

BUNDLE_FILE_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("arrived_at", TimestampType(), False),
        StructField("body", StringType(), True),
    ]
)

LARGE_BODY = 100_000_000  # bytes; a variant holds 128 MiB at most, and its keys come on top of the text

STAGING_COLUMNS = ("resource_type", "resource_id", "resource", "source_file", "load_timestamp")


def _json_string(v: Column) -> Column:
    """The text of a variant that holds a JSON string; NULL for any other JSON type."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def json_files(files: DataFrame) -> DataFrame:
    """Rows of ``files`` whose name ends in '.json' (case-sensitive)."""
    return files.where(F.col("file_name").endswith(".json"))


def parse_bundles(files: DataFrame) -> DataFrame:
    """Classify every '.json' file and keep its parsed entry list.

    Returns ``file_name, arrived_at, reason, entry`` where ``reason`` is NULL for a
    good file, else 'empty', 'malformed' or 'no_entry', and ``entry`` is the
    list of a good file's entries as variants.
    """
    body = F.col("body")
    is_large = F.octet_length(body) > LARGE_BODY
    large_is_one, large_entries = large_document_list(body, "entry")
    parsed = json_files(files).select(
        "file_name",
        "arrived_at",
        (body.isNull() | ~body.rlike(r"^\s*\S")).alias("_blank"),
        F.when(~is_large, json_document(body)).alias("_v"),
        F.when(is_large, F.struct(large_is_one.alias("is_one"), large_entries.alias("entry"))).alias("_large"),
    )
    entries = parsed.withColumn("entry", F.coalesce("_large.entry", F.try_variant_get("_v", "$.entry", "array<variant>")))
    reason = (
        F.when(F.col("_blank"), F.lit("empty"))
        .when(F.col("_v").isNull() & ~F.coalesce("_large.is_one", F.lit(False)), F.lit("malformed"))
        .when(F.col("entry").isNull(), F.lit("no_entry"))
    )
    return entries.select("file_name", "arrived_at", reason.alias("reason"), "entry")


def ingest_log(parsed: DataFrame) -> DataFrame:
    """One pass over parsed files: a row per bad file and a row per entry of a good file.

    Columns: ``file_name, arrived_at, file_reason, entry_position,
    resource_type, resource_id, reason, resource``.  Bad files have their
    ``file_reason`` and no entry columns.  For entries, ``reason`` is NULL for a
    valid entry of a supported type and names the first rejection otherwise
    ('unsupported_type' entries are valid entries of another type);
    ``resource_type`` is the type text whenever it is a JSON string.
    """
    exploded = parsed.select(
        "file_name",
        "arrived_at",
        F.col("reason").alias("file_reason"),
        F.posexplode_outer("entry").alias("entry_position", "_e"),
    ).where(F.col("file_reason").isNotNull() | F.col("entry_position").isNotNull())
    resource = node(F.col("_e"), "$.resource")
    typed = exploded.select(
        "file_name",
        "arrived_at",
        "file_reason",
        "entry_position",
        resource.alias("resource"),
        node(F.col("_e"), "$.resource.resourceType").alias("_type"),
        node(F.col("_e"), "$.resource.id").alias("_id"),
    )
    has_resource = F.when(F.col("_type").isNotNull(), F.lit(True)).otherwise(is_object(F.col("resource")))
    rtype, rid = _json_string(F.col("_type")), _json_string(F.col("_id"))
    reason = (
        F.when(~has_resource, F.lit("no_resource"))
        .when(F.coalesce(rtype, F.lit("")) == "", F.lit("no_type"))
        .when(F.coalesce(rid, F.lit("")) == "", F.lit("no_id"))
        .when(~rtype.isin(*SUPPORTED_TYPES), F.lit("unsupported_type"))
    )
    entry = F.col("file_reason").isNull()
    return typed.select(
        "file_name",
        "arrived_at",
        "file_reason",
        F.col("entry_position").cast("int").alias("entry_position"),
        F.when(entry, rtype).alias("resource_type"),
        F.when(entry & (reason.isNull() | (reason == "unsupported_type")), rid).alias("resource_id"),
        F.when(entry, reason).alias("reason"),
        F.when(entry & has_resource, F.to_json("resource")).alias("resource"),
    )


def bad_files(log: DataFrame) -> DataFrame:
    """One row per file that cannot be loaded: ``file_name, reason``."""
    return log.where(F.col("file_reason").isNotNull()).select(
        "file_name", F.col("file_reason").alias("reason")
    )


def entries_of(log: DataFrame) -> DataFrame:
    """The entry rows of an ingest log (entries of good files)."""
    return log.where(F.col("file_reason").isNull())


def valid_entries(entries: DataFrame) -> DataFrame:
    """Entries with an object resource and non-empty string type and id, any type."""
    return entries.where(F.col("reason").isNull() | (F.col("reason") == "unsupported_type"))


def bundle_resources(entries: DataFrame) -> DataFrame:
    """``file_name, entry_position, resource_type, resource_id`` of every valid entry."""
    return valid_entries(entries).select(
        "file_name", "entry_position", "resource_type", "resource_id"
    )


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Entries that are not staged, with the first reason that applies."""
    return entries.where(F.col("reason").isNotNull()).select(
        "file_name", "entry_position", "reason", "resource_type"
    )


def file_kind(prefix: str) -> Column:
    """True for files whose name after the last '/' starts with ``prefix``."""
    return F.substring_index(F.col("file_name"), "/", -1).startswith(prefix)


def first_writes(entries: DataFrame, key: tuple[str, ...] = ("resource_type", "resource_id")) -> DataFrame:
    """The earliest write of each key: by ``arrived_at``, then ``file_name``, then position.

    Returns ``key..., resource, source_file``.
    """
    order = F.struct("arrived_at", "file_name", "entry_position")
    won = entries.groupBy(*key).agg(
        F.min_by(F.struct("resource", "file_name"), order).alias("_w")
    )
    return won.select(
        *key, F.col("_w.resource").alias("resource"), F.col("_w.file_name").alias("source_file")
    )


def staging_candidates(entries: DataFrame) -> DataFrame:
    """First writes of valid entries of the supported types."""
    return first_writes(entries.where(F.col("reason").isNull()))


def load_totals(entries: DataFrame, types: DataFrame) -> DataFrame:
    """Offered entries and distinct staged ids per supported type; every type listed.

    ``types`` is a one-column (``resource_type``) table of the supported types.
    """
    counts = (
        entries.where(F.col("reason").isNull())
        .groupBy("resource_type")
        .agg(F.count(F.lit(1)).alias("offered"), F.count_distinct("resource_id").alias("written"))
    )
    return types.join(F.broadcast(counts), "resource_type", "left").select(
        "resource_type",
        F.coalesce("offered", F.lit(0)).cast("bigint").alias("offered"),
        F.coalesce("written", F.lit(0)).cast("bigint").alias("written"),
    )


def load_counts_by_file(entries: DataFrame) -> DataFrame:
    """Offered and staged resources per good file and supported type that the file holds.

    ``offered`` counts the file's valid entries, ``written`` those that are the first
    write of their key.  Texts of resources are not read.
    """
    supported = entries.where(F.col("reason").isNull())
    offered = supported.groupBy("file_name", "resource_type").agg(F.count(F.lit(1)).alias("offered"))
    winners = supported.groupBy("resource_type", "resource_id").agg(
        F.min(F.struct("arrived_at", "file_name", "entry_position"))["file_name"].alias("file_name")
    )
    written = winners.groupBy("file_name", "resource_type").agg(F.count(F.lit(1)).alias("written"))
    return offered.join(written, ["file_name", "resource_type"], "left").select(
        "file_name", "resource_type", "offered", F.coalesce("written", F.lit(0)).cast("bigint").alias("written")
    )


def organization_staging(entries: DataFrame) -> DataFrame:
    """First writes of Organization entries of hospital files: ``resource_id, resource, source_file``."""
    orgs = entries.where(
        file_kind("hospital_") & F.col("reason").isNull() & (F.col("resource_type") == "Organization")
    )
    return first_writes(orgs, ("resource_id",))


def practitioner_staging(entries: DataFrame) -> DataFrame:
    """First writes of Practitioner and PractitionerRole entries of practitioner files."""
    people = entries.where(
        file_kind("practitioner_")
        & F.col("reason").isNull()
        & F.col("resource_type").isin("Practitioner", "PractitionerRole")
    )
    return first_writes(people)


def id_occurrences(entries: DataFrame) -> DataFrame:
    """How many valid entries of hospital files carry each id, repeats included."""
    return (
        valid_entries(entries)
        .where(file_kind("hospital_"))
        .groupBy("resource_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def id_source_files(entries: DataFrame) -> DataFrame:
    """For each id in hospital files, the file of every entry holding it, sorted.

    Entries are first counted per (id, file), so the list is assembled from one
    record per file rather than one per entry.
    """
    per_file = (
        valid_entries(entries)
        .where(file_kind("hospital_"))
        .groupBy("resource_id", "file_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    lists = per_file.groupBy("resource_id").agg(
        F.sort_array(F.collect_list(F.struct("file_name", "n"))).alias("_f")
    )
    files = F.flatten(F.transform("_f", lambda x: F.array_repeat(x["file_name"], x["n"].cast("int"))))
    return lists.select("resource_id", files.alias("files"))


def unique_ids_by_type(entries: DataFrame) -> DataFrame:
    """Distinct non-empty string ids per resourceType in practitioner files, any type."""
    typed = entries.where(
        file_kind("practitioner_") & ~F.coalesce(F.col("reason"), F.lit("")).isin("no_resource", "no_type")
    )
    return typed.groupBy("resource_type").agg(
        F.count_distinct("resource_id").cast("bigint").alias("unique_count")
    )


def dedupe_staged(staged: DataFrame) -> DataFrame:
    """One row per staged key: the lowest staging_id's row, its copies and distinct texts.

    Distinct texts are counted by their SHA-256 digest, so the shuffle carries
    32 bytes per copy instead of the whole text.
    """
    return staged.groupBy("resource_type", "resource_id").agg(
        F.min("staging_id").alias("staging_id"),
        F.min_by("resource", "staging_id").alias("resource"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.sha2(F.col("resource"), 256)).alias("versions"),
    )


def resource_history(staged: DataFrame) -> DataFrame:
    """Every version of each staged resource with the period in which it was the latest.

    Copies are ordered by load time, then ``staging_id``; a copy whose text equals
    the one just before it is no new version.  Texts that are not valid JSON are
    skipped.  Versions are told apart by digest, and the texts join them at the end.
    """
    valid = staged.where(json_document(F.col("resource")).isNotNull())
    copies = valid.select(
        "resource_type", "resource_id", "staging_id", "load_timestamp", F.sha2("resource", 256).alias("digest")
    )
    in_order = Window.partitionBy("resource_type", "resource_id").orderBy("load_timestamp", "staging_id")
    before = copies.withColumn("before", F.lag("digest").over(in_order))
    versions = before.where(F.col("before").isNull() | (F.col("before") != F.col("digest")))
    dated = versions.select(
        "resource_type",
        "resource_id",
        F.row_number().over(in_order).alias("version"),
        "staging_id",
        F.col("load_timestamp").alias("valid_from"),
        F.lead("load_timestamp").over(in_order).alias("valid_to"),
        F.lead("staging_id").over(in_order).isNull().alias("is_current"),
    )
    return dated.join(staged.select("staging_id", "resource"), "staging_id").select(
        "resource_type", "resource_id", "version", "staging_id", "resource", "valid_from", "valid_to", "is_current"
    )
