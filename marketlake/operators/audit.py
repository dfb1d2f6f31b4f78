"""Counts, freshness and previews of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def news_stats(news: DataFrame) -> DataFrame:
    """Articles per ticker and the latest sync time, largest ticker first."""
    return (news.groupBy("ticker")
                .agg(F.count(F.lit(1)).alias("article_count"), F.max("synced_at").alias("last_sync")))


def embedding_stats(vectors: DataFrame) -> DataFrame:
    """Article vectors per ticker and the latest embedding time."""
    return (vectors.groupBy("ticker")
                   .agg(F.count(F.lit(1)).alias("embedding_count"), F.max("embedded_at").alias("last_embedded")))


def chunk_stats(chunks: DataFrame) -> DataFrame:
    """Chunk vectors per stored chunk ticker and the latest embedding time."""
    return (chunks.groupBy("ticker")
                  .agg(F.count(F.lit(1)).alias("chunk_count"), F.max("embedded_at").alias("last_embedded")))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, repeated rows included."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def vector_completeness(chunks: DataFrame, name: str = "chunk_vectors") -> DataFrame:
    """Total rows and rows carrying a vector."""
    return chunks.agg(F.count(F.lit(1)).alias("total_rows"),
                      F.count("embedding").alias("with_embedding")).select(
        F.lit(name).alias("table_name"), "total_rows", "with_embedding")


def recent_records(records: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recently synced records (ties by id), ranked from 1.

    ``orderBy + limit`` plans as a top-k per task and a final merge, so only
    ``n`` rows per task move; the rank is then numbered over those ``n`` rows.
    """
    top = records.orderBy(F.col("synced_at").desc(), F.col("id")).limit(n)
    w = Window.orderBy(F.col("synced_at").desc(), F.col("id"))
    return top.select(F.row_number().over(w).alias("rank"), "id", "payload", "synced_at")


def table_preview(chunks: DataFrame, n: int = 10, text_chars: int = 50) -> DataFrame:
    """The first ``n`` chunk rows by id, text cut to ``text_chars`` code points, no vector."""
    return (chunks.orderBy("id").limit(n)
                  .select("id", "article_id", "ticker", "chunk_index",
                          F.substring("chunk_text", 1, text_chars).alias("chunk_text")))


def seen_items(spark: SparkSession, seen: int) -> DataFrame:
    """What a sync reports: the number of items it was given."""
    return spark.createDataFrame([(seen,)], "items_seen long")
