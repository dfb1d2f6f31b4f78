"""The history of articles that a feed returns again and again, sometimes changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.history import last_before

ARRIVAL = ["fetched_at", "fetch_id", "position"]


def _fields(payload: str) -> Column:
    """Top-level fields of a JSON object, their values as text that is equal for equal values."""
    fields = F.try_variant_get(F.try_parse_json(payload), "$", "map<string,variant>")
    return F.transform_values(fields, lambda _, value: F.coalesce(F.to_json(value), F.lit("null")))


def article_versions(flat: DataFrame) -> DataFrame:
    """Every version of every article, how long it was current and which fields changed.

    ``flat`` holds each landed row once, with ``id``, the columns of ``ARRIVAL`` and ``payload``.
    A version is an unbroken run of equal payloads; one that returns later is a new version. Key
    order, spacing and ways of writing a number don't matter.
    """
    rows = flat.select("id", *ARRIVAL, F.to_json(F.try_parse_json("payload")).alias("payload"))
    rows = rows.withColumn("_digest", F.sha2("payload", 256))
    day = F.to_date("fetched_at")
    rows = last_before(rows, ["id"], day, ARRIVAL, "_digest", "_before")
    starts = F.col("_before").isNull() | (F.col("_before") != F.col("_digest"))
    rows = rows.select("id", *ARRIVAL, F.when(starts, F.struct(*ARRIVAL)).alias("_start"), F.when(starts, F.col("payload")).alias("payload"))
    # Later rows of a version belong to the last start before them.
    rows = last_before(rows, ["id"], day, ARRIVAL, "_start", "_running")
    versions = (rows.groupBy("id", F.coalesce("_start", "_running").alias("_start"))
                .agg(F.count("*").alias("fetches"), F.max("payload").alias("payload"))
                .withColumn("_fields", _fields("payload")))
    history = Window.partitionBy("id").orderBy("_start")
    versions = versions.select("*", F.row_number().over(history).alias("version"), F.lag("_fields").over(history).alias("_old"),
                               F.lead("_start.fetched_at").over(history).alias("valid_to"))
    names = F.array_union(F.map_keys("_old"), F.map_keys("_fields"))
    changed = F.filter(names, lambda n: ~F.try_element_at("_old", n).eqNullSafe(F.try_element_at("_fields", n)))
    return versions.select("id", "version", F.col("_start.fetched_at").alias("valid_from"), "valid_to", "fetches",
                           F.coalesce(F.array_sort(changed), F.array().cast("array<string>")).alias("changed"), "payload")
