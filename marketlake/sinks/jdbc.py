"""The serving relational database: partitioned reads and deduplicated exports.

Spark's JDBC source and sink do the work; JSON and vectors travel as text
(``to_json``), the literal form relational vector and JSON types accept.
Credentials belong in the connection properties the caller passes, never in
the DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import scratch_path


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8, predicates: list[str] | None = None) -> DataFrame:
    """Read a table in parallel: by a numeric column's range, or by explicit predicates."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def news_for_export(news: DataFrame) -> DataFrame:
    """News rows with keywords as JSON text (the payload already is)."""
    return news.withColumn("keywords", F.to_json("keywords"))


def vectors_for_export(vectors: DataFrame) -> DataFrame:
    """Vector rows with the embedding as ``[x1,x2,...]`` text."""
    return vectors.withColumn("embedding", F.to_json("embedding"))


def serving_export(spark: SparkSession, rows: DataFrame, url: str, table: str, properties: dict,
                   key: str = "id", batch_size: int = 1000) -> DataFrame:
    """Append the rows whose key the serving table lacks; returns what was sent.

    The anti join against the target's keys makes a retried or repeated
    export add nothing.
    """
    existing = spark.read.jdbc(url, f"(SELECT {key} FROM {table}) ids", properties=properties)
    staged = scratch_path(spark, "export")
    rows.join(existing, key, "left_anti").write.parquet(staged)
    fresh = spark.read.parquet(staged)  # the join would find nothing new once the rows are sent
    fresh.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=properties)
    return fresh
