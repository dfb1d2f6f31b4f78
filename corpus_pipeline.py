"""From raw documents to piece ids for training.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the one before it kept, and
returns documents with the columns it was given; the last one returns piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.line_dedup import line_dedup
from marketlake.llm.mixing import mix_sources
from marketlake.llm.ngram_join import ngram_join
from marketlake.llm.queries import documents, labelled_texts
from marketlake.llm.sentencepiece_codec import encode_pieces
from marketlake.llm.toxicity import toxicity
from marketlake.session import scratch_path


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row`` of its own for each, also where ids are null or repeated; stored, so it stays the same."""
    path = scratch_path(docs.sparkSession, "rows")
    docs.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not, judging by the labelled ones."""
    labelled = labelled_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity(docs, labelled).filter("score < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    cleaned = line_dedup(docs).filter("n_repeated = 0 or text != ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares most five-word sequences."""
    rows = numbered(docs)
    groups = ngram_join(rows, id_col="row").select(F.col("doc_id").alias("row"), "component_id")
    first = groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's target asks; one taken twice is two rows."""
    rows = numbered(docs)
    taken = mix_sources(rows, id_col="row").filter("copies > 0").select(F.col("doc_id").alias("row"), "copies")
    return (rows.join(taken, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document taken."""
    return encode_pieces(docs).select("doc_id", "lang", "source", "piece_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram join", drop_near_copies),
    ("source mix", mix),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored before the next stage."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
