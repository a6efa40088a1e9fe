"""JSON expressions built on Spark's Variant type.

``try_parse_json`` validates a whole document in the JVM; the type of each field
is read back with ``schema_of_variant`` so that a field of the wrong JSON type
(a quoted number, a number where text is due) becomes null instead of being
coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARK = "end-of-the-only-value"
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse_whole(text: Column, first: str) -> Column:
    """Variant of a text that is one complete JSON value starting with ``first``; null otherwise.

    Spark's parser stops after the first value. The text is therefore parsed as an
    array's first element with a mark after it: if anything else stands in the
    text, the mark is not the second and last element.
    """
    begins = F.btrim(text, F.lit(" \t\r\n")).startswith(first)
    both = F.when(begins, F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_MARK}"]'))))

    def only(v: Column) -> Column:
        whole = (F.try_variant_get(v, "$[1]", "string") == _MARK) & F.try_variant_get(v, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(v, "$[0]", "variant"))

    # As a lambda's argument the text is parsed once, although the result is looked at three times.
    return F.get(F.transform(F.array(both), only), 0)


def parse_object(text) -> Column:
    """Variant of a text that is exactly one complete JSON object, white space aside; null otherwise."""
    return _parse_whole(_col(text), "{")


def parse_array(text) -> Column:
    """Variant of a text that is exactly one complete JSON array, white space aside; null otherwise."""
    return _parse_whole(_col(text), "[")


def once(name: str, value: Column) -> Column:
    """``value`` as a column that later filters use but never compute again.

    A filter on a plain column is moved below it together with the column's
    expression; it cannot move below a generator.
    """
    return F.inline(F.array(F.struct(value.alias(name))))


def json_kind(v, field: str) -> Column:
    """Variant type name of ``field`` in object ``v`` (``BIGINT``, ``STRING``, ``VOID`` ...).

    Null when the field is absent.
    """
    return F.schema_of_variant(F.try_variant_get(_col(v), f"$.{field}", "variant"))


def is_integer(kind: Column) -> Column:
    return kind.isin(*INTEGER_TYPES)


def is_number(kind: Column) -> Column:
    return kind.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def typed_field(v, field: str, json_type: str) -> Column:
    """``field`` of object ``v`` as a Spark value when it has ``json_type``, else null.

    ``json_type`` is ``integer`` (bigint), ``number`` (double) or ``string``.
    """
    kind = json_kind(v, field)
    path = f"$.{field}"
    if json_type == "integer":
        return F.when(is_integer(kind), F.try_variant_get(_col(v), path, "bigint"))
    if json_type == "number":
        return F.when(is_number(kind), F.try_variant_get(_col(v), path, "double"))
    if json_type == "string":
        return F.when(kind == "STRING", F.try_variant_get(_col(v), path, "string"))
    raise ValueError(f"unknown JSON type {json_type!r}")


def is_integer_null_or_absent(v, field: str) -> Column:
    """True when ``field`` is a JSON integer, JSON null or absent."""
    kind = json_kind(v, field)
    return kind.isNull() | (kind == "VOID") | is_integer(kind)
