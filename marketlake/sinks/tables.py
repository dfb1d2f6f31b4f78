"""Appending writes that count what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketlake.operators.changes import new_rows_only
from marketlake.sources.tables import path_exists


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "append",
                partition_by: list[str] | None = None) -> int:
    """Append ``df`` (creating the table on first write) and return the rows written.

    The count is observed during the write itself, so the plan runs once.
    An empty batch writes no files.
    """
    obs = Observation("written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if df.isEmpty():
        return 0
    writer = observed.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get["rows"])


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and return it as stored, so that what follows doesn't compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def land(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows whose keys the table at ``path`` doesn't have, and return the whole table.

    Landing the same rows again adds nothing.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        rows = new_rows_only(rows, spark.read.schema(rows.schema).parquet(path), keys)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
