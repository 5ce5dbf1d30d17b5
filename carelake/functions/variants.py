"""Column helpers over parsed JSON (Spark VARIANT values).

A staged resource is parsed once with ``json_document``; every field is then
read with ``try_variant_get``, which never fails on a shape it does not expect
(a list where an object was expected, text where a number was expected) but
returns NULL.  All helpers stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODING_TYPE = "array<struct<system:string,code:string,display:string>>"
IDENTIFIER_TYPE = "array<struct<system:string,value:string>>"

# The variant type names that hold JSON numbers.
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
# Text that reads as a decimal number (optionally signed, optional exponent).
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def json_document(text: Column) -> Column:
    """``text`` as a variant if it is exactly one JSON document, else NULL.

    Spark's parser stops where the first document ends, whatever follows.  The text
    is therefore parsed as the first element of a list whose second is the text's own
    hash: anything after the document would come between the two.
    """
    mark = F.md5(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == mark, F.try_variant_get(both, "$[0]", "variant"))


def large_document_list(text: Column, name: str) -> tuple[Column, Column]:
    """Whether ``text`` is exactly one JSON document, and its list ``name`` as variants, else NULL.

    For documents that are too large for one variant: the elements are parsed one by one.
    """
    mark = F.md5(text)
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>")
    is_one = F.coalesce(F.try_element_at(both, F.lit(2)) == mark, F.lit(False))
    elements = F.from_json(F.try_element_at(both, F.lit(1)), f"{name} array<variant>")[name]
    return is_one, F.when(is_one, elements)


def is_object(v: Column) -> Column:
    """True for a JSON object, false for anything else and NULL."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def get(v: Column, path: str, type_: str = "string") -> Column:
    """The value at ``path`` as ``type_``; NULL when absent or not convertible."""
    return F.try_variant_get(v, path, type_)


def node(v: Column, path: str) -> Column:
    """The JSON node at ``path`` as a variant, or NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def present(v: Column) -> Column:
    """True when a variant node exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def is_empty(v: Column) -> Column:
    """True when a variant node is absent, null, ``[]``, ``{}`` or an empty text."""
    return ~present(v) | F.to_json(v).isin("[]", "{}", '""')


def first_or_self(v: Column, path: str) -> Column:
    """A field that may be an object or a list: the list's first element, else the object."""
    return F.coalesce(node(v, f"{path}[0]"), node(v, path))


def array_of(v: Column, path: str, type_: str = "variant") -> Column:
    """The list at ``path`` as ``array<type_>``; ``[]`` when absent or not a list."""
    return F.coalesce(F.try_variant_get(v, path, f"array<{type_}>"), F.array().cast(f"array<{type_}>"))


def codings(v: Column, path: str = "$.coding") -> Column:
    """All codings under ``path`` as ``array<struct<system, code, display>>``; ``[]`` when absent."""
    return F.coalesce(F.try_variant_get(v, path, CODING_TYPE), F.array().cast(CODING_TYPE))


def first_coding(v: Column, field: str, path: str = "$.coding") -> Column:
    """``system``, ``code`` or ``display`` of the first coding under ``path``."""
    return get(v, f"{path}[0].{field}")


def is_bad_number(v: Column) -> Column:
    """True for a present, non-null value that is neither a JSON number nor numeric text."""
    kind = F.schema_of_variant(v)
    numeric = kind.rlike(NUMBER_TYPES) | (
        (kind == F.lit("STRING")) & F.coalesce(get(v, "$").rlike(DECIMAL_TEXT), F.lit(False))
    )
    return present(v) & ~numeric
