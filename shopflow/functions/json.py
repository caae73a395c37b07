"""JSON helpers built on Spark's VARIANT type.

Parsing a document once into a VARIANT and reading fields from it keeps all work in
the JVM. ``scalar_text`` gives a field the way a SQL ``JSON_VALUE`` does: a string's
content or a number's or boolean's literal, and null for JSON null, objects and
arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def parse(col: Column) -> Column:
    """Parse JSON text into a VARIANT; malformed text gives null.

    The parser ignores what follows a complete value. So the text is parsed as the first of two
    elements, the second a hash of the text: whatever else the text holds after its value, be
    it a closing bracket, keeps the hash from standing there.
    """
    both = F.try_parse_json(F.concat(F.lit("["), col, F.lit(","), F.xxhash64(col).cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(both, "$[1]", "bigint") == F.xxhash64(col), F.try_variant_get(both, "$[0]", "variant"))


# A number outside strings, after whatever stands between it and the last one.
_BARE_NUMBER = (r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9\-])*+)'
                r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?[0-9]++)?+)(?![0-9.eE+\-])")


def parse_literal(col: Column) -> Column:
    """:func:`parse` with numbers kept as written: ``1.50`` stays ``1.50``, as text."""
    return parse(F.regexp_replace(col, _BARE_NUMBER, '$1"$2"'))


def as_array(variant: Column) -> Column:
    """The VARIANT as ``array<variant>`` when it is a JSON array, else null."""
    return F.try_variant_get(variant, "$", "array<variant>")


def parse_array(col: Column) -> Column:
    """Parse JSON text that must be an array, numbers as written; anything else gives null."""
    return as_array(parse_literal(col))


def key(variant: Column, name: str) -> Column:
    """A top-level member of a JSON object as a VARIANT (null when absent)."""
    return F.try_variant_get(variant, f'$["{name}"]', "variant")


def kind(variant: Column) -> Column:
    """The JSON type name of a VARIANT: STRING, BIGINT, DECIMAL(..), OBJECT<..>, ..."""
    return F.schema_of_variant(variant)


def is_container(variant: Column) -> Column:
    return kind(variant).rlike("^(OBJECT|ARRAY)")


def scalar_text(variant: Column) -> Column:
    """JSON_VALUE semantics: scalar as text, null for null, objects and arrays."""
    return (F.when(variant.isNull() | F.is_variant_null(variant), F.lit(None).cast("string"))
            .when(is_container(variant), F.lit(None).cast("string"))
            .otherwise(F.try_variant_get(variant, "$", "string")))


def member_text(variant: Column, name: str) -> Column:
    """``scalar_text`` of one top-level member."""
    return scalar_text(key(variant, name))


def is_nonempty_array(variant: Column) -> Column:
    arr = as_array(variant)
    return F.coalesce(F.size(arr) > 0, F.lit(False))
