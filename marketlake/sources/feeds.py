"""Cursor-paged feeds: landed pages expanded into their items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.json import jarray, jstring, json_text, parse_object


def paged_records(pages: DataFrame) -> DataFrame:
    """One row per element of ``items`` of every page whose body is a JSON object.

    ``next_cursor`` is the page's link to the next page; null (absent, null or
    empty) ends the chain.
    """
    # A body that is not a JSON object parses to null and yields no items.
    df = pages.withColumn("_v", parse_object("body"))
    cursor = jstring(F.col("_v"), "$.next_cursor")
    df = df.select("page_id", "sync_id", "path", "page_no", "fetched_at",
                   F.when(cursor != "", cursor).alias("next_cursor"),
                   F.posexplode(jarray(F.col("_v"), "$.items")).alias("position", "_e"))
    return df.select("page_id", "sync_id", "path", "page_no",
                     F.col("position").cast("int").alias("position"),
                     jstring(F.col("_e"), "$.id").alias("item_id"),
                     json_text(F.col("_e")).alias("item"),
                     "next_cursor", "fetched_at")
