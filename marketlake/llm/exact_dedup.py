"""Exact deduplication of texts that differ only in blanks.

Some texts (an error page, an empty string) can make up a third of a corpus.  A
Misra-Gries sketch finds such digests first; there are at most ``BUCKETS *
PER_BUCKET`` of them, so the copy to keep of each is broadcast and their rows never
move.  The remaining digests are rare by construction and are grouped by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.staging import cut

BLANKS = r"[\x20\x09-\x0D]+"
BUCKETS = 64
PER_BUCKET = 32
TRACKED = 512


def exact_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, the row that stands for its text.

    Two texts are equal when they are identical after deleting all blanks; a null text
    counts as empty.  Of equal texts the one with the most characters stays, then the
    one with the smallest id.  Rows with equal ids are counted one by one.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row.
    An empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut(docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(text).alias("chars"),
        F.unhex(F.sha2(F.regexp_replace(text, BLANKS, ""), 256)).alias("digest")))
    best = F.min(F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").alias("id")))

    frequent = (rows.select(F.xxhash64("digest").alias("key"))
                .groupBy(F.pmod("key", F.lit(BUCKETS)).alias("bucket"))
                .agg(F.expr(f"approx_top_k(key, {PER_BUCKET}, {TRACKED})").alias("top"))
                .select(F.explode("top").alias("top"))
                .select(F.col("top.item").alias("key")))
    winners = (rows.withColumn("key", F.xxhash64("digest"))
               .join(F.broadcast(frequent), "key", "left_semi")
               .groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
               .filter("group_size > 1"))

    marked = rows.join(F.broadcast(winners), "digest", "left")
    hot = marked.filter("best is not null")
    alike = Window.partitionBy("digest")
    rest = (marked.filter("best is null")
            .withColumn("best", best.over(alike))
            .withColumn("group_size", F.count("*").over(alike)))
    return hot.unionByName(rest).select(
        "doc_id",
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("doc_id") == F.col("best.id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
