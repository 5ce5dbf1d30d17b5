"""Curation: staged FHIR resources -> flat, typed tables.

The input is a staged-resource table ``(resource_type, resource_id, resource,
staging_id, load_timestamp)``.  ``parsed_resources`` keeps, per key, the row
with the lowest ``staging_id`` (a grouped ``min_by``: partial aggregation
before the shuffle, so a key staged many times sends one record per task),
parses its text once into a VARIANT and drops rows that are not valid JSON.
Written once, its result serves every operator here.

Each ``curate_*`` operator is then a projection over the variant, with
``posexplode`` where one resource yields many rows (claim lines, EOB items,
contained coverages).  Nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import after_last_colon, iso_timestamp, money_total, reference_id
from carelake.functions.variants import (
    IDENTIFIER_TYPE,
    array_of,
    codings,
    first_coding,
    first_or_self,
    get,
    is_bad_number,
    is_empty,
    json_document,
    node,
    present,
)

STAGED_KEY = ("resource_type", "resource_id")
PAYMENT = "decimal(28,6)"  # exact sums, in whatever order they are added up


def parsed_resources(staged: DataFrame, order_by: str = "staging_id") -> DataFrame:
    """One parsed row per key: ``resource_type, resource_id, v, load_timestamp``.

    The row with the lowest ``order_by`` wins; a winner whose text is not valid
    JSON is skipped.
    """
    picked = staged.groupBy(*STAGED_KEY).agg(
        F.min_by(F.struct("resource", "load_timestamp"), F.col(order_by)).alias("_w"),
    )
    return parse_unique(picked.select(*STAGED_KEY, "_w.resource", "_w.load_timestamp"))


def parse_unique(resources: DataFrame) -> DataFrame:
    """As ``parsed_resources``, for a table that has one row per key already."""
    parsed = resources.select(*STAGED_KEY, json_document(F.col("resource")).alias("v"), "load_timestamp")
    return parsed.where(F.col("v").isNotNull())


def staged_of_type(staged: DataFrame, resource_type: str, order_by: str = "staging_id") -> DataFrame:
    """The parsed resources of one type: ``resource_id, v, load_timestamp``.

    ``staged`` is a staged-resource table or already the result of ``parsed_resources``.
    """
    of_type = staged.where(F.col("resource_type") == F.lit(resource_type))
    parsed = of_type if "v" in staged.columns else parsed_resources(of_type, order_by)
    return parsed.select("resource_id", "v", "load_timestamp")


# ---- warehouse inputs --------------------------------------------------------


def curate_organizations(staged: DataFrame) -> DataFrame:
    v = F.col("v")
    return staged_of_type(staged, "Organization").select(
        get(v, "$.id").alias("organization_id"),
        get(v, "$.name").alias("organization_name"),
        get(v, "$.type[0].coding[0].code").alias("organization_type"),
        get(v, "$.active", "boolean").alias("active"),
    )


def curate_claims(staged: DataFrame) -> DataFrame:
    v = F.col("v")
    diagnoses = F.transform(
        array_of(v, "$.diagnosis"),
        lambda d: F.struct(
            reference_id(get(d, "$.diagnosisReference.reference")).alias("diagnosis"),
            get(first_or_self(d, "$.sequence"), "$", "int").alias("sequence"),
        ),
    )
    insurances = F.transform(
        array_of(v, "$.insurance"),
        lambda i: F.struct(get(i, "$.coverage.display").alias("coverage")),
    )
    return staged_of_type(staged, "Claim").select(
        get(v, "$.id").alias("claim_id"),
        reference_id(get(v, "$.patient.reference")).alias("patient_id"),
        reference_id(get(v, "$.provider.reference")).alias("provider_reference_id"),
        get(v, "$.type.coding[0].code").alias("claim_type_info"),
        get(v, "$.total.value", "double").alias("total_value"),
        diagnoses.alias("diagnoses"),
        insurances.alias("all_insurances"),
        iso_timestamp(get(v, "$.created")).alias("created"),
    )


def _items(parsed: DataFrame, id_name: str, *keep: str) -> DataFrame:
    """One row per element of ``item``: ``<id_name>, item_position, it`` plus the parent columns."""
    return parsed.select(
        get(F.col("v"), "$.id").alias(id_name),
        "load_timestamp",
        *keep,
        F.posexplode(array_of(F.col("v"), "$.item")).alias("item_position", "it"),
    )


def curate_claim_items(staged: DataFrame) -> DataFrame:
    it = F.col("it")
    product = node(it, "$.productOrService")
    return _items(staged_of_type(staged, "Claim"), "claim_id").select(
        "claim_id",
        F.col("item_position").cast("int").alias("item_position"),
        get(first_or_self(it, "$.sequence"), "$", "int").alias("item_sequence"),
        first_coding(first_or_self(it, "$.category"), "code").alias("item_type"),
        first_coding(product, "code").alias("item_code"),
        first_coding(product, "display").alias("item_display"),
        first_coding(product, "system").alias("item_system"),
        get(it, "$.servicedPeriod.start").alias("service_start"),
        get(it, "$.servicedPeriod.end").alias("service_end"),
        get(it, "$.net.value", "double").alias("net_value"),
        get(it, "$.net.currency").alias("net_currency"),
        reference_id(get(first_or_self(it, "$.encounter"), "$.reference")).alias("encounter"),
    )


def curate_encounters(staged: DataFrame) -> DataFrame:
    v = F.col("v")
    return staged_of_type(staged, "Encounter").select(
        get(v, "$.id").alias("encounter_id"),
        get(v, "$.class.code").alias("encounter_class"),
        iso_timestamp(get(v, "$.period.start")).alias("start_datetime"),
        iso_timestamp(get(v, "$.period.end")).alias("end_datetime"),
        reference_id(get(v, "$.subject.reference")).alias("patient_id"),
    )


def curate_conditions(staged: DataFrame) -> DataFrame:
    v = F.col("v")
    code = node(v, "$.code")
    category = node(v, "$.category[0]")
    return staged_of_type(staged, "Condition").select(
        get(v, "$.id").alias("condition_id"),
        first_coding(code, "code").alias("code"),
        first_coding(code, "system").alias("code_system"),
        codings(code).alias("codings"),
        get(code, "$.text").alias("code_text"),
        first_coding(category, "display").alias("category"),
        first_coding(category, "code").alias("category_code"),
        codings(category).alias("category_codings"),
    )


# ---- observations ------------------------------------------------------------


def curate_observations(staged: DataFrame) -> DataFrame:
    """One row per Observation with its code, typed value, references and time.

    The value comes from the first present kind among valueQuantity,
    valueString, valueCodeableConcept, valueDateTime and valuePeriod.
    """
    v = F.col("v")
    code = node(v, "$.code")
    all_codings = codings(code)
    quantity = node(v, "$.valueQuantity")
    text = node(v, "$.valueString")
    concept = node(v, "$.valueCodeableConcept")
    date_time = node(v, "$.valueDateTime")
    period = node(v, "$.valuePeriod")
    has_q, has_s, has_c, has_d, has_p = (present(x) for x in (quantity, text, concept, date_time, period))
    value_text = (
        F.when(has_q, F.lit(None).cast("string"))
        .when(has_s, get(text, "$"))
        .when(has_c, get(concept, "$.text"))
        .when(has_d, get(date_time, "$"))
        .when(has_p, F.to_json(period))
    )
    value_codings = F.when(~has_q & ~has_s & has_c, codings(concept)).otherwise(
        F.array().cast("array<struct<system:string,code:string,display:string>>")
    )
    return staged_of_type(staged, "Observation").select(
        get(v, "$.id").alias("observation_id"),
        F.when(F.size(all_codings) > 0, get(v, "$.status")).alias("status"),
        first_coding(code, "code").alias("obs_code"),
        first_coding(code, "system").alias("system"),
        get(code, "$.text").alias("obs_code_text"),
        all_codings.alias("codings"),
        F.when(has_q, get(quantity, "$.value", "double")).alias("value_numeric"),
        value_text.alias("value_text"),
        F.when(has_q, get(quantity, "$.unit")).alias("unit"),
        value_codings.alias("value_codings"),
        after_last_colon(get(first_or_self(v, "$.subject"), "$.reference")).alias("patient_id"),
        after_last_colon(get(first_or_self(v, "$.encounter"), "$.reference")).alias("encounter_id"),
        iso_timestamp(get(v, "$.effectiveDateTime")).alias("effective_datetime"),
        "load_timestamp",
    )


# ---- explanation of benefit ----------------------------------------------------

# Numeric fields of an EOB item, checked in this order; the first bad one names the reject.
_ITEM_NUMBER_CHECKS = (
    ("quantity", lambda it: is_bad_number(node(it, "$.quantity.value"))),
    ("unit_price", lambda it: is_bad_number(node(it, "$.quantity.unitPrice"))),
    ("net", lambda it: is_bad_number(node(it, "$.net.value"))),
    ("total", lambda it: is_bad_number(node(first_or_self(it, "$.total"), "$.amount.value"))),
    (
        "adjudication",
        lambda it: F.exists(array_of(it, "$.adjudication"), lambda a: is_bad_number(node(a, "$.amount.value"))),
    ),
    ("amount", lambda it: F.exists(array_of(it, "$.amount"), lambda a: is_bad_number(node(a, "$.value")))),
)


def _reject_reason(it: Column) -> Column:
    reason = F.lit(None).cast("string")
    for name, check in reversed(_ITEM_NUMBER_CHECKS):
        reason = F.when(check(it), F.lit(name)).otherwise(reason)
    return reason


def eob_items_with_reason(staged: DataFrame) -> DataFrame:
    """Every EOB item (``eob_id, item_position, it, load_timestamp``) with its reject reason.

    ``reason`` is NULL for an accepted item.  Both the accepted items and the
    rejects derive from this one parse, so a job writing both can compute it
    once.
    """
    items = _items(staged_of_type(staged, "ExplanationOfBenefit"), "eob_id")
    return items.withColumn("reason", _reject_reason(F.col("it")))


def rejected_items(with_reason: DataFrame) -> DataFrame:
    """The items of ``eob_items_with_reason`` that carry a reason: ``eob_id, item_position, reason``."""
    return with_reason.where(F.col("reason").isNotNull()).select(
        "eob_id", F.col("item_position").cast("int").alias("item_position"), "reason"
    )


def eob_item_rejects(staged: DataFrame) -> DataFrame:
    """EOB items with a non-numeric value in a numeric field, and the first such field."""
    return rejected_items(eob_items_with_reason(staged))


def _zero_to_null(x: Column) -> Column:
    return F.when(x != F.lit(0.0), x)


def curate_eob_items(staged: DataFrame) -> DataFrame:
    """One row per accepted EOB item: codes, period, location, quantities, money and adjudications."""
    return accepted_items(eob_items_with_reason(staged))


def accepted_items(with_reason: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The curated rows of the items of ``eob_items_with_reason`` that carry no reason.

    ``keep`` names further columns of ``with_reason`` to carry along.
    """
    it = F.col("it")
    category = first_or_self(it, "$.category")
    product = first_or_self(it, "$.productOrService")
    place = first_or_self(it, "$.location")
    location = F.when(~is_empty(node(it, "$.location")), place).otherwise(first_or_self(it, "$.locationCodeableConcept"))
    quantity = node(it, "$.quantity")
    has_quantity = present(quantity)
    net = node(it, "$.net")
    total_amount = node(first_or_self(it, "$.total"), "$.amount")
    encounters = F.transform(
        F.coalesce(
            F.try_variant_get(it, "$.encounter", "array<struct<reference:string>>"),
            F.array(F.struct(get(it, "$.encounter.reference").alias("reference"))),
        ),
        lambda e: e["reference"],
    )
    first_encounter = F.try_element_at(F.filter(encounters, lambda r: r.isNotNull() & (r != F.lit(""))), F.lit(1))
    adjudication = F.transform(
        array_of(it, "$.adjudication"),
        lambda a: F.struct(
            get(a, "$.category.coding[0].code").alias("code"),
            get(a, "$.category.coding[0].display").alias("display"),
            get(a, "$.amount.value", "double").alias("value"),
            get(a, "$.amount.currency").alias("currency"),
        ),
    )
    amount = F.transform(
        array_of(it, "$.amount"),
        lambda a: F.struct(
            _zero_to_null(get(a, "$.value", "double")).alias("value"),
            get(a, "$.currency").alias("currency"),
        ),
    )
    accepted = with_reason.where(F.col("reason").isNull())
    return accepted.select(
        "eob_id",
        F.col("item_position").cast("int").alias("item_position"),
        get(first_or_self(it, "$.sequence"), "$", "int").alias("sequence"),
        get(first_or_self(it, "$.diagnosisSequence"), "$", "int").alias("diagnosis_sequence"),
        first_coding(category, "system").alias("category_system"),
        first_coding(category, "code").alias("category_code"),
        first_coding(category, "display").alias("category_display"),
        first_coding(product, "system").alias("product_system"),
        first_coding(product, "code").alias("product_code"),
        first_coding(product, "display").alias("product_display"),
        get(product, "$.text").alias("product_text"),
        iso_timestamp(get(it, "$.servicedPeriod.start")).alias("service_start"),
        iso_timestamp(get(it, "$.servicedPeriod.end")).alias("service_end"),
        first_coding(location, "system").alias("location_system"),
        first_coding(location, "code").alias("location_code"),
        first_coding(location, "display").alias("location_display"),
        first_encounter.alias("encounter"),
        F.when(has_quantity, F.coalesce(get(quantity, "$.value", "double"), F.lit(0.0))).alias("quantity"),
        F.when(has_quantity, F.coalesce(get(quantity, "$.unitPrice", "double"), F.lit(0.0))).alias("unit_price"),
        F.when(present(net), _zero_to_null(get(net, "$.value", "double")))
        .otherwise(get(total_amount, "$.value", "double"))
        .alias("net_value"),
        F.when(present(net), get(net, "$.currency")).otherwise(get(total_amount, "$.currency")).alias("net_currency"),
        adjudication.alias("adjudication"),
        amount.alias("amount"),
        "load_timestamp",
        *keep,
    )


def _contained_coverages(staged: DataFrame) -> DataFrame:
    parsed = staged_of_type(staged, "ExplanationOfBenefit")
    slim = parsed.select(
        get(F.col("v"), "$.id").alias("eob_id"),
        _insurance_refs(F.col("v")).alias("insurance"),
        "load_timestamp",
        array_of(F.col("v"), "$.contained").alias("contained"),
    )
    exploded = slim.select(
        "eob_id", "insurance", "load_timestamp", F.posexplode("contained").alias("contained_position", "c")
    )
    return exploded.where(get(F.col("c"), "$.resourceType") == F.lit("Coverage"))


def _insurance_refs(eob: Column) -> Column:
    """The EOB's insurance entries as ``(ref, focal)``; ``ref`` is a contained id without its ``#``."""
    return F.transform(
        array_of(eob, "$.insurance"),
        lambda i: F.struct(
            F.regexp_replace(get(i, "$.coverage.reference"), r"^#+", "").alias("ref"),
            get(i, "$.focal", "boolean").alias("focal"),
        ),
    )


def _focal_flag(insurance: Column, own_id: Column) -> Column:
    """The focal flag of the last insurance entry naming ``own_id`` (NULL when none does)."""
    matching = F.filter(insurance, lambda i: i["ref"] == own_id)
    return F.when(own_id.isNotNull(), F.try_element_at(matching, F.lit(-1))["focal"])


def curate_eob_coverage(staged: DataFrame) -> DataFrame:
    """One row per Coverage contained in an EOB, with the focal flag its insurance gives it."""
    c = F.col("c")
    own_id = get(c, "$.id")
    type_ = first_or_self(c, "$.type")
    type_display = first_coding(type_, "display")
    return _contained_coverages(staged).select(
        "eob_id",
        F.col("contained_position").cast("int").alias("contained_position"),
        F.when(F.coalesce(own_id, F.lit("")) != F.lit(""), own_id)
        .otherwise(F.concat(F.col("eob_id"), F.lit("-coverage")))
        .alias("coverage_id"),
        get(c, "$.status").alias("status"),
        first_coding(type_, "code").alias("type_code"),
        first_coding(type_, "system").alias("type_system"),
        F.when(F.coalesce(type_display, F.lit("")) != F.lit(""), type_display)
        .otherwise(get(type_, "$.text"))
        .alias("type_display"),
        codings(type_).alias("type_codings"),
        get(c, "$.identifier[0].value").alias("identifier_value"),
        get(c, "$.identifier[0].system").alias("identifier_system"),
        F.coalesce(F.try_variant_get(c, "$.identifier", IDENTIFIER_TYPE), F.array().cast(IDENTIFIER_TYPE)).alias(
            "identifiers"
        ),
        get(c, "$.beneficiary.reference").alias("beneficiary_ref"),
        get(c, "$.payor[0].display").alias("payor"),
        get(c, "$.subscriber.reference").alias("subscriber_id"),
        iso_timestamp(get(c, "$.period.start")).alias("period_start"),
        iso_timestamp(get(c, "$.period.end")).alias("period_end"),
        _focal_flag(F.col("insurance"), own_id).alias("focal"),
        "load_timestamp",
    )


def coverage_count(staged: DataFrame) -> DataFrame:
    """Contained Coverage resources per EOB (0 when none)."""
    v = F.col("v")
    coverages = F.filter(array_of(v, "$.contained"), lambda c: get(c, "$.resourceType") == F.lit("Coverage"))
    return staged_of_type(staged, "ExplanationOfBenefit").select(
        get(v, "$.id").alias("eob_id"),
        F.size(coverages).cast("bigint").alias("coverage_count"),
    )


def coverage_stats(counts: DataFrame) -> DataFrame:
    """One row summarising coverage counts: EOBs, total, min, max and mean (zeros when empty)."""
    n = F.col("coverage_count")
    return counts.agg(
        F.count(F.lit(1)).alias("eob_count"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("total_coverages"),
        F.coalesce(F.min(n), F.lit(0)).cast("bigint").alias("min_coverages"),
        F.coalesce(F.max(n), F.lit(0)).cast("bigint").alias("max_coverages"),
        F.coalesce(F.avg(n), F.lit(0.0)).alias("mean_coverages"),
    )


def eob_payor(eob: Column) -> Column:
    """The payor that answers for an EOB's items.

    It is the first payor display of the first contained Coverage that the
    EOB's insurance marks focal (as ``curate_eob_coverage`` flags it), else of
    the first contained Coverage; NULL when the EOB contains no Coverage.
    """
    coverages = F.filter(array_of(eob, "$.contained"), lambda c: get(c, "$.resourceType") == F.lit("Coverage"))
    insurance = _insurance_refs(eob)
    focal = F.filter(coverages, lambda c: F.coalesce(_focal_flag(insurance, get(c, "$.id")), F.lit(False)))
    chosen = F.coalesce(F.try_element_at(focal, F.lit(1)), F.try_element_at(coverages, F.lit(1)))
    return get(chosen, "$.payor[0].display")


def eob_item_totals(staged: DataFrame) -> DataFrame:
    """Billed value of accepted EOB items per product, payor and currency.

    Columns: ``product_code, product_display, payor, net_currency, item_count,
    priced_items, total_net``.  Every accepted item counts in exactly one
    group, under its EOB's ``eob_payor``; ``total_net`` is the exact sum of the
    items' ``net_value`` (as ``curate_eob_items`` defines it), NULL when no item
    of the group has one.  The payor is taken from the EOB's own contained
    coverages in the same pass that explodes its items, so no join is needed;
    the grouping combines map-side before its one shuffle.
    """
    parsed = staged_of_type(staged, "ExplanationOfBenefit").withColumn("payor", eob_payor(F.col("v")))
    items = _items(parsed, "eob_id", "payor").withColumn("reason", _reject_reason(F.col("it")))
    accepted = accepted_items(items, keep=("payor",))
    return accepted.groupBy("product_code", "product_display", "payor", "net_currency").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count("net_value").alias("priced_items"),
        money_total(F.col("net_value")).alias("total_net"),
    )


def eob_payments(staged: DataFrame) -> DataFrame:
    """One row per accepted EOB item and currency: what was submitted, paid as benefit and as copay.

    Columns: ``payor`` (see ``eob_payor``), ``month`` (first day of the EOB's UTC month of creation),
    ``created``, ``currency``, the three sums and ``unpaid`` (1 if something was submitted but
    no benefit paid).  Only adjudications with a value count.
    """
    v = F.col("v")
    parsed = staged_of_type(staged, "ExplanationOfBenefit")
    parsed = parsed.withColumns({"payor": eob_payor(v), "created": iso_timestamp(get(v, "$.created"))})
    items = _items(parsed, "eob_id", "payor", "created").withColumn("reason", _reject_reason(F.col("it")))
    paid = accepted_items(items, keep=("payor", "created")).select(
        "eob_id", "item_position", "payor", "created", F.explode("adjudication").alias("a")
    )
    value, code = F.col("a.value"), F.col("a.code")

    def total(name: str) -> Column:
        return F.sum(F.when(code == name, value.cast(PAYMENT))).alias(name)

    def some(name: str) -> Column:
        return F.coalesce(F.max((code == name) & (value > 0)), F.lit(False))

    by_item = paid.where(value.isNotNull()).groupBy("eob_id", "item_position", "payor", "created", F.col("a.currency").alias("currency"))
    return by_item.agg(
        *map(total, ("submitted", "benefit", "copay")), (some("submitted") & ~some("benefit")).cast("long").alias("unpaid")
    ).withColumn("month", F.trunc("created", "month"))


def payment_totals(payments: DataFrame) -> DataFrame:
    """Sums of ``eob_payments`` per payor, month and currency."""
    sums = [F.coalesce(F.sum(name), F.lit(0)).cast(PAYMENT).alias(name) for name in ("submitted", "benefit", "copay")]
    return payments.groupBy("payor", "month", "currency").agg(*sums, F.sum("unpaid").alias("unpaid"))
