"""Strict JSON parsing and typed field access on Spark's VARIANT type.

Crawl responses and search documents arrive as JSON text of uneven quality:
HTML error pages, truncated bodies, bare ``NaN``, single-quoted literals,
trailing text.  Everything here runs inside the JVM as built-in expressions,
so parsing stays in whole-stage code generation and no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Appended after the body before parsing.  A body that is one complete JSON
# value followed by anything else no longer parses as a two-element array.
_END_MARK = '"\\u0000bazaar-end"'


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_json(text: Column | str) -> Column:
    """Parse text as strict JSON into a VARIANT, or NULL when it is not.

    Strict means RFC 8259: no NaN or Infinity, no single quotes, no comments
    and nothing after the value.  ``try_parse_json`` alone already rejects the
    first three but ignores trailing text, so the body is parsed as the first
    element of ``[body, <end mark>]`` and accepted only when exactly that
    array comes back.  One parse per row, no Python.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit("," + _END_MARK + "]")))
    ok = (
        (F.try_variant_get(wrapped, "$[1]", "string") == F.lit("\u0000bazaar-end"))
        & F.variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(ok, F.variant_get(wrapped, "$[0]", "variant"))


def with_parsed(df: DataFrame, name: str, text: Column | str) -> DataFrame:
    """Add ``strict_json(text)`` as column ``name``, parsed exactly once per row.

    Parsing is the expensive step of every JSON job.  A plain ``withColumn``
    lets the optimizer push later filters (``reason IS NULL``, ``price IS
    NOT NULL``) below the projection by substituting the parse expression
    into them, so a body would be parsed once per use.  Producing the
    value through a one-element ``explode`` keeps it a generated column:
    filters on it stay above the generator and read the parsed value.
    """
    return df.select("*", F.explode(F.array(strict_json(text))).alias(name))


def vtype(v: Column, path: str = "$") -> Column:
    """Variant type at ``path`` as Spark names it: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID.

    Every JSON integer that fits 64 bits is BIGINT; ``5.0`` is a DECIMAL.
    NULL when the path is absent.
    """
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_object(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object (cheap: a struct cast, not a schema walk)."""
    return F.try_variant_get(v, path, "struct<`\u0000`:int>").isNotNull()


def is_array(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON array."""
    return F.try_variant_get(v, path, "array<variant>").isNotNull()


def json_text(v: Column, path: str) -> Column:
    """String value at ``path``, NULL when absent, JSON null, or not a string."""
    return F.when(vtype(v, path) == "STRING", F.variant_get(v, path, "string"))


def json_long(v: Column, path: str, digit_strings: bool = True, signed_strings: bool = False) -> Column:
    """Integer at ``path`` as BIGINT.

    A JSON integer counts; with ``digit_strings`` so does a string holding
    only decimal digits (``signed_strings`` also allows a leading sign).
    Floats such as ``5.0``, booleans, other text, absent and null give NULL.
    """
    t = vtype(v, path)
    as_long = F.when(t == "BIGINT", F.try_variant_get(v, path, "bigint"))
    if digit_strings:
        pattern = r"\A[+-]?[0-9]+\z" if signed_strings else r"\A[0-9]+\z"
        s = F.variant_get(v, path, "string")
        as_long = as_long.when((t == "STRING") & s.rlike(pattern), s.try_cast("bigint"))
    return as_long


def integral_text_to_long(text: Column) -> Column:
    """Text of a number with no fractional part (``5``, ``5.0``) as BIGINT, else NULL.

    For JSON written by spreadsheet tools, where integer columns with gaps
    become floats and empty cells a bare ``NaN``.
    """
    d = text.try_cast("decimal(38,6)")
    plain = F.regexp_extract(text, r"\A([+-]?[0-9]+)(?:\.0*)?\z", 1)
    whole = text.try_cast("double")
    exponent = text.rlike("[eE]") & d.isNotNull() & (whole == F.floor(whole))
    return F.when(plain != "", plain.try_cast("bigint")).when(exponent, d.try_cast("bigint"))
