"""Loose records to a typed table: casts, defaults and NOT NULL rules with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_schema(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Cast every column of ``schema`` with ``try_cast``; fill defaults; name the first broken rule.

    Adds ``reject_reason``: ``"<column> is required"`` for a NOT NULL column
    that is null after defaults, ``"<column> is not a <type>"`` for a value
    that does not cast; null when the row conforms.  Missing columns read as
    null.
    """
    defaults = defaults or {}
    cols, checks = [], []
    for field in schema.fields:
        raw = F.col(field.name) if field.name in df.columns else F.lit(None)
        cast = raw.try_cast(field.dataType)
        if field.name in defaults:
            cast = F.coalesce(cast, F.lit(defaults[field.name]).cast(field.dataType))
        cols.append(cast.alias(field.name))
        checks.append(F.when(raw.isNotNull() & raw.try_cast(field.dataType).isNull(),
                             F.lit(f"{field.name} is not a {field.dataType.simpleString()}")))
        if not field.nullable:
            checks.append(F.when(cast.isNull(), F.lit(f"{field.name} is required")))
    return df.select(*cols, F.coalesce(*checks).alias("reject_reason"))
