"""Column helpers shared by the operators.

All helpers return Spark Column expressions, so they run inside whole-stage
code generation (or, for higher-order functions, inside the JVM) and never
call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODING_TYPE = "array<struct<system:string,code:string,display:string>>"

# A full calendar date, then a time and an offset if given; names of time zones are not ISO-8601.
ISO_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)
BARE_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
NOT_UUID = bytes(17)


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text -> UTC instant; partial dates, empty text and junk -> NULL.

    A full ``yyyy-MM-dd`` date is required first because Spark's string cast
    also accepts ``2020`` or ``2020-03``.  Time and offset are optional.
    """
    return F.when(text.rlike(ISO_TIMESTAMP), F.try_to_timestamp(text))


def iso_text(ts: Column) -> Column:
    """A timestamp as ISO-8601 text in UTC to the millisecond (``2020-03-01T10:00:00.000Z``).

    The session time zone is UTC (see ``carelake.session``), so the text is UTC.
    """
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def utc_date(text: Column) -> Column:
    """ISO text -> its UTC calendar date; a bare date is itself, anything else NULL."""
    return F.when(text.rlike(BARE_DATE), F.try_to_date(text)).otherwise(
        F.to_date(iso_timestamp(text))
    )


def reference_id(ref: Column) -> Column:
    """Id part of a reference: text after the last ':' or '/' (``urn:uuid:x`` -> ``x``)."""
    return F.regexp_extract(ref, r"([^:/]*)$", 1)


def after_last_colon(ref: Column) -> Column:
    """Text after the last ':' (``Patient/1`` stays as it is)."""
    return F.substring_index(ref, ":", -1)


def packed_id(text: Column) -> Column:
    """An id in fewer bytes, for shuffles: a lower-case UUID as its 16 bytes, other text as it is after a longer mark.

    Different ids stay different, so packed ids can be joined; ``unpacked_id`` gives the text back.
    """
    return F.when(text.rlike(UUID), F.unhex(F.replace(text, F.lit("-")))).otherwise(
        F.concat(F.lit(NOT_UUID), text.cast("binary"))
    )


def unpacked_id(packed: Column) -> Column:
    """The text of a ``packed_id``."""
    digits = F.lower(F.hex(packed))
    dashed = F.concat_ws("-", *(F.substring(digits, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    return F.when(F.octet_length(packed) == 16, dashed).otherwise(
        F.substr(packed, F.lit(len(NOT_UUID) + 1)).cast("string")
    )


def exact_money(value: Column) -> Column:
    """A money value at 2 decimals as an exact decimal, ready to be summed."""
    return value.cast("decimal(18,2)")


def money_total(value: Column) -> Column:
    """Exact sum of values taken at 2 decimals, rounded half up, as a double.

    Summing decimals makes the result independent of partitioning and of the
    order in which partial sums are merged.
    """
    return F.round(F.sum(exact_money(value)), 2).cast("double")
