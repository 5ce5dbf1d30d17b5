"""Curation operators against a plain-Python reading of the same staged resources."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from carelake.operators import curate
from table_compare import assert_same_multiset, rows_of_spark

_DECIMAL_TEXT = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
_FULL_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _reject_constants(token):
    raise ValueError(token)


def _unique_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _parse(text):
    try:
        return json.loads(text, parse_constant=_reject_constants, object_pairs_hook=_unique_keys)
    except (TypeError, ValueError):
        return None


def winners(rows, resource_type):
    """Parsed resources of ``resource_type``: lowest staging_id per key, valid JSON only."""
    best = {}
    for staging_id, rtype, rid, text in rows:
        if rtype == resource_type and (rid not in best or staging_id < best[rid][0]):
            best[rid] = (staging_id, text)
    parsed = (_parse(text) for _, text in best.values())
    return [v for v in parsed if v is not None]


def field(v, *path):
    for step in path:
        if isinstance(step, int):
            v = v[step] if isinstance(v, list) and len(v) > step else None
        else:
            v = v.get(step) if isinstance(v, dict) else None
        if v is None:
            return None
    return v


def first_or_self(v):
    return v[0] if isinstance(v, list) and v else (None if isinstance(v, list) else v)


def text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and _DECIMAL_TEXT.match(v):
        return float(v)
    return None


def whole(v):
    n = number(v)
    return int(n) if n is not None and n == int(n) else None


def bad_number(v):
    return v is not None and number(v) is None


def instant(v):
    if not isinstance(v, str) or not _FULL_DATE.match(v):
        return None
    try:
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return round(t.timestamp(), 6)


def codings(concept):
    items = field(concept, "coding")
    if not isinstance(items, list) or not all(isinstance(c, dict) for c in items):
        return ()
    return tuple((text(c.get("system")), text(c.get("code")), text(c.get("display"))) for c in items)


def first_coding(concept):
    return (codings(concept) or ((None, None, None),))[0]


def listed(v, name):
    found = field(v, name)
    return found if isinstance(found, list) else []


def _canonical(v):
    """JSON text with sorted keys and no spaces, so equal values compare equal."""
    return json.dumps(v, sort_keys=True, separators=(",", ":"))


def _canonical_text(t):
    if isinstance(t, str) and t.startswith("{"):
        parsed = _parse(t)
        return t if parsed is None else _canonical(parsed)
    return t


def after_last_colon(ref):
    return None if ref is None else ref.split(":")[-1]


def _staged_rows(base_dir):
    t = pq.read_table(f"{base_dir}/fhir_resources.parquet", columns=["staging_id", "resource_type", "resource_id", "resource"])
    return list(zip(*(t.column(c).to_pylist() for c in t.column_names)))


def expected_observations(rows):
    out = Counter()
    for v in winners(rows, "Observation"):
        code = field(v, "code")
        cods = codings(code)
        kinds = ["valueQuantity", "valueString", "valueCodeableConcept", "valueDateTime", "valuePeriod"]
        kind = next((k for k in kinds if field(v, k) is not None), None)
        value = field(v, kind) if kind else None
        numeric = number(field(value, "value")) if kind == "valueQuantity" else None
        unit = text(field(value, "unit")) if kind == "valueQuantity" else None
        value_text = {
            "valueString": text(value),
            "valueCodeableConcept": text(field(value, "text")),
            "valueDateTime": text(value),
            "valuePeriod": _canonical(value),
        }.get(kind)
        value_codings = codings(value) if kind == "valueCodeableConcept" else ()
        out[
            (
                text(field(v, "id")),
                text(field(v, "status")) if cods else None,
                cods[0][1] if cods else None,
                cods[0][0] if cods else None,
                text(field(code, "text")),
                cods,
                None if numeric is None else round(numeric, 6),
                value_text,
                unit,
                value_codings,
                after_last_colon(text(field(first_or_self(field(v, "subject")), "reference"))),
                after_last_colon(text(field(first_or_self(field(v, "encounter")), "reference"))),
                instant(field(v, "effectiveDateTime")),
            )
        ] += 1
    return out


def _reject_reason(item):
    total = first_or_self(field(item, "total"))
    checks = [
        ("quantity", bad_number(field(item, "quantity", "value"))),
        ("unit_price", bad_number(field(item, "quantity", "unitPrice"))),
        ("net", bad_number(field(item, "net", "value"))),
        ("total", bad_number(field(total, "amount", "value"))),
        (
            "adjudication",
            any(bad_number(field(a, "amount", "value")) for a in (field(item, "adjudication") or []))
            if isinstance(field(item, "adjudication"), list)
            else False,
        ),
        (
            "amount",
            any(bad_number(field(a, "value")) for a in field(item, "amount"))
            if isinstance(field(item, "amount"), list)
            else False,
        ),
    ]
    return next((name for name, bad in checks if bad), None)


def _first_encounter(item):
    refs = field(item, "encounter")
    refs = refs if isinstance(refs, list) else [refs]
    found = [text(field(r, "reference")) for r in refs]
    return next((r for r in found if r), None)


def expected_eob_items(rows):
    accepted, rejected = Counter(), Counter()
    for v in winners(rows, "ExplanationOfBenefit"):
        items = field(v, "item")
        if not isinstance(items, list):
            continue
        eob_id = text(field(v, "id"))
        for pos, item in enumerate(items):
            reason = _reject_reason(item)
            if reason:
                rejected[(eob_id, pos, reason)] += 1
                continue
            product = first_or_self(field(item, "productOrService"))
            quantity = field(item, "quantity")
            net = field(item, "net")
            total = field(first_or_self(field(item, "total")), "amount")
            if net is not None:
                net_value = number(field(net, "value"))
                net_value = None if net_value == 0 else net_value
                currency = text(field(net, "currency"))
            else:
                net_value, currency = number(field(total, "value")), text(field(total, "currency"))
            q = None if quantity is None else (number(field(quantity, "value")) or 0.0)
            p = None if quantity is None else (number(field(quantity, "unitPrice")) or 0.0)
            place = first_or_self(field(item, "location") or field(item, "locationCodeableConcept"))
            accepted[
                (
                    eob_id,
                    pos,
                    whole(first_or_self(field(item, "sequence"))),
                    whole(first_or_self(field(item, "diagnosisSequence"))),
                    *first_coding(first_or_self(field(item, "category"))),
                    *first_coding(product),
                    text(field(product, "text")),
                    instant(field(item, "servicedPeriod", "start")),
                    instant(field(item, "servicedPeriod", "end")),
                    *first_coding(place),
                    _first_encounter(item),
                    q,
                    p,
                    None if net_value is None else round(net_value, 6),
                    currency,
                    tuple(
                        (*first_coding(field(a, "category"))[1:], number(field(a, "amount", "value")), text(field(a, "amount", "currency")))
                        for a in listed(item, "adjudication")
                    ),
                    tuple((number(field(a, "value")) or None, text(field(a, "currency"))) for a in listed(item, "amount")),
                )
            ] += 1
    return accepted, rejected


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def staged(request, spark, data_root):
    base_dir = str(data_root / request.param)
    return spark.read.parquet(f"{base_dir}/fhir_resources.parquet"), _staged_rows(base_dir)


def test_observations_match_python_reading(staged):
    df, rows = staged
    got = curate.curate_observations(df).drop("load_timestamp")
    position = got.columns.index("value_text")
    spark_rows = Counter()
    for row, n in rows_of_spark(got).items():
        spark_rows[row[:position] + (_canonical_text(row[position]),) + row[position + 1 :]] += n
    assert_same_multiset(spark_rows, expected_observations(rows))


def test_eob_items_and_rejects_match_python_reading(staged):
    df, rows = staged
    accepted, rejected = expected_eob_items(rows)
    items = curate.curate_eob_items(df).drop("load_timestamp")
    assert len(items.columns) == 23
    assert_same_multiset(rows_of_spark(items), accepted)
    assert_same_multiset(rows_of_spark(curate.eob_item_rejects(df)), rejected)


def test_items_and_rejects_partition_every_item(staged):
    df, _ = staged
    items = curate.curate_eob_items(df).select("eob_id", "item_position")
    rejects = curate.eob_item_rejects(df).select("eob_id", "item_position")
    assert items.join(rejects, ["eob_id", "item_position"]).count() == 0
    both = items.unionByName(rejects)
    assert both.count() == both.distinct().count()


# Made-up places of an item, and the display that counts.
PLACES = [
    ({"location": [], "locationCodeableConcept": {"coding": [{"display": "ward"}]}}, "ward"),
    ({"location": {}, "locationCodeableConcept": {"coding": [{"display": "ward"}]}}, "ward"),
    ({"location": None, "locationCodeableConcept": [{"coding": [{"display": "ward"}]}]}, "ward"),
    ({"location": {"coding": [{"display": "home"}]}, "locationCodeableConcept": {"coding": [{"display": "ward"}]}}, "home"),
    ({"location": {"text": "home"}, "locationCodeableConcept": {"coding": [{"display": "ward"}]}}, None),
    ({}, None),
]


def test_an_empty_location_gives_way_to_the_concept(spark):
    eob = json.dumps({"id": "e", "item": [place for place, _ in PLACES]})
    schema = "resource_type string, resource_id string, resource string, staging_id long, load_timestamp timestamp"
    df = spark.createDataFrame([("ExplanationOfBenefit", "e", eob, 1, None)], schema)
    got = {r.item_position: r.location_display for r in curate.curate_eob_items(df).collect()}
    assert got == {i: shown for i, (_, shown) in enumerate(PLACES)}


def expected_coverages(rows):
    """Contained coverages and, for every EOB, how many it has."""
    found, counts = Counter(), Counter()
    for v in winners(rows, "ExplanationOfBenefit"):
        eob_id = text(field(v, "id"))
        flags = {}
        for entry in listed(v, "insurance"):
            reference = text(field(entry, "coverage", "reference"))
            flags[reference and reference.lstrip("#")] = field(entry, "focal")
        coverages = [(i, c) for i, c in enumerate(listed(v, "contained")) if field(c, "resourceType") == "Coverage"]
        counts[eob_id, len(coverages)] += 1
        for position, c in coverages:
            own_id, kind = text(field(c, "id")), first_or_self(field(c, "type"))
            identifiers = tuple((text(field(i, "system")), text(field(i, "value"))) for i in listed(c, "identifier"))
            found[
                (
                    eob_id,
                    position,
                    own_id or f"{eob_id}-coverage",
                    text(field(c, "status")),
                    *(first_coding(kind)[i] for i in (1, 0)),
                    first_coding(kind)[2] or text(field(kind, "text")),
                    codings(kind),
                    identifiers[0][1] if identifiers else None,
                    identifiers[0][0] if identifiers else None,
                    identifiers,
                    text(field(c, "beneficiary", "reference")),
                    text(field(c, "payor", 0, "display")),
                    text(field(c, "subscriber", "reference")),
                    instant(field(c, "period", "start")),
                    instant(field(c, "period", "end")),
                    flags.get(own_id) if own_id else None,
                )
            ] += 1
    return found, counts


def test_coverages_match_python_reading(staged):
    df, rows = staged
    found, counts = expected_coverages(rows)
    assert_same_multiset(rows_of_spark(curate.curate_eob_coverage(df).drop("load_timestamp")), found)
    got = curate.coverage_count(df)
    assert_same_multiset(rows_of_spark(got), counts)
    sizes = [n for (_, n), times in counts.items() for _ in range(times)]
    stats = (len(sizes), sum(sizes), min(sizes), max(sizes), round(sum(sizes) / len(sizes), 6))
    assert_same_multiset(rows_of_spark(curate.coverage_stats(got)), Counter([stats]))
    assert tuple(curate.coverage_stats(got.limit(0)).first()) == (0, 0, 0, 0, 0.0)


def _cents(x):
    return decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def test_eob_item_totals_match_items_under_their_coverage_payor(staged):
    df, _ = staged
    coverages = {}
    for eob_id, position, payor, focal in curate.curate_eob_coverage(df).select(
        "eob_id", "contained_position", "payor", "focal"
    ).collect():
        coverages.setdefault(eob_id, []).append((position, payor, bool(focal)))
    payor_of = {}
    for eob_id, found in coverages.items():
        found.sort()
        chosen = next((c for c in found if c[2]), found[0])
        payor_of[eob_id] = chosen[1]
    groups = {}
    for eob_id, code, display, currency, net in curate.curate_eob_items(df).select(
        "eob_id", "product_code", "product_display", "net_currency", "net_value"
    ).collect():
        g = groups.setdefault((code, display, payor_of.get(eob_id), currency), [0, 0, None])
        g[0] += 1
        if net is not None:
            g[1] += 1
            g[2] = (g[2] or decimal.Decimal(0)) + _cents(net)
    expected = Counter(
        (key + (n, priced, None if total is None else round(float(total), 6))) for key, (n, priced, total) in groups.items()
    )
    assert_same_multiset(rows_of_spark(curate.eob_item_totals(df)), expected)
