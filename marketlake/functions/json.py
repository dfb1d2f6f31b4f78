"""JSON expressions over Spark's VARIANT type.

A VARIANT keeps JSON null apart from an absent key, which several feed rules
need (a present-but-null price wins over later keys).  Text is parsed once
with ``try_parse_json``; fields are then read with ``try_variant_get``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_object(text) -> Column:
    """The text as a VARIANT when it is a JSON object, else null.

    A JSON text is an object exactly when its first non-whitespace character
    is ``{`` and it parses.
    """
    t = _col(text)
    return F.when(t.rlike(r"^[ \t\n\r]*\{"), F.try_parse_json(t))


def jfield(v, path: str) -> Column:
    """Sub-value at a JSON path as a VARIANT: SQL null when absent, variant null for JSON null."""
    return F.try_variant_get(_col(v), path, "variant")


def jpresent(v, path: str) -> Column:
    """True when the key exists (its value may be JSON null)."""
    return jfield(v, path).isNotNull()


def jnull(v, path: str) -> Column:
    """True when the key holds JSON null."""
    return F.coalesce(F.is_variant_null(jfield(v, path)), F.lit(False))


def jtype(v, path: str = "$") -> Column:
    """The JSON type of a value: OBJECT, ARRAY, STRING, BIGINT, DOUBLE, DECIMAL, BOOLEAN, VOID."""
    s = F.schema_of_variant(jfield(v, path))
    return F.regexp_extract(s, r"^([A-Z]+)", 1)


def jstring(v, path: str) -> Column:
    """Strings as they are, numbers and booleans as their text; objects and arrays null."""
    t = jtype(v, path)
    return F.when(t.isin("STRING", "BIGINT", "DOUBLE", "DECIMAL", "BOOLEAN", "FLOAT"),
                  F.try_variant_get(_col(v), path, "string"))


def jdouble(v, path: str) -> Column:
    """Numbers as double; anything else null."""
    t = jtype(v, path)
    return F.when(t.isin("BIGINT", "DOUBLE", "DECIMAL", "FLOAT"),
                  F.try_variant_get(_col(v), path, "double"))


def jlong(v, path: str) -> Column:
    """Numbers as bigint (fractions truncated); anything else null."""
    t = jtype(v, path)
    return F.when(t.isin("BIGINT", "DOUBLE", "DECIMAL", "FLOAT"),
                  F.try_variant_get(_col(v), path, "bigint"))


def jarray(v, path: str) -> Column:
    """An array value as ``array<variant>``; null when absent or not an array."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def json_text(v) -> Column:
    """A VARIANT back to compact JSON text."""
    return F.to_json(_col(v))


def jtext(v, path: str) -> Column:
    """A field expected to hold text, read once as a string (null when absent or null)."""
    return F.try_variant_get(_col(v), path, "string")


def rows_where(cond: Column, row: Column) -> Column:
    """A generator emitting ``row``'s fields only where ``cond`` holds.

    Use it as ``df.select(rows_where(...))`` in place of ``select`` + ``where``
    when the condition reads a parsed document: a plain ``where`` would be
    pushed below the projection that parses, and the parse would run again
    inside the filter.  Inside one generator the parse runs once per row.
    """
    return F.inline(F.when(cond, F.array(row)))
