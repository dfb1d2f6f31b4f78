"""Which fields landed JSON has, with their types, so that a feed's changes are noticed."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import ship_package

JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


def fields_of(text: str | None) -> list[tuple[str, str]] | None:
    """Each path of a document with each type found there, sorted; None for text that isn't JSON.

    The document itself has the path ``''``; elements of an array share the path ``...[]``.
    """
    try:
        open_values = [("", json.loads(text, parse_constant=_not_json))]
    except (TypeError, ValueError, RecursionError):
        return None
    found = set()
    while open_values:
        path, value = open_values.pop()
        found.add((path, JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            open_values += [(f"{path}.{name}" if path else name, inner) for name, inner in value.items()]
        elif isinstance(value, list):
            open_values += [(path + "[]", inner) for inner in value]
    return sorted(found)


def field_types(documents: DataFrame) -> DataFrame:
    """Per source, path and type: how many documents have it, and when the first and last of them were fetched.

    ``documents`` has ``source, text, fetched_at``. Most documents of a source have the same
    fields, so they are counted by their whole list of fields before the lists are taken apart.
    """
    ship_package(documents.sparkSession)

    @F.pandas_udf("array<struct<path:string,type:string>>")
    def listed(texts: pd.Series) -> pd.Series:
        return texts.map(fields_of)

    seen = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    shapes = (documents.select("source", F.col("fetched_at").alias("first_seen"), F.col("fetched_at").alias("last_seen"),
                               listed("text").alias("fields"))
              .groupBy("source", "fields").agg(F.count("*").alias("documents"), *seen))
    return (shapes.select("source", "documents", "first_seen", "last_seen", F.inline("fields"))
            .groupBy("source", "path", "type").agg(F.sum("documents").alias("documents"), *seen))
