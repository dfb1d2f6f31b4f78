"""The corpus jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.embedding_dedup import embedding_dedup
from marketlake.llm.exact_dedup import exact_dedup
from marketlake.llm.fill_in_middle import fill_in_middle, frame_digests
from marketlake.llm.license_scan import license_scan
from marketlake.llm.line_dedup import line_dedup
from marketlake.llm.mixing import mix_sources
from marketlake.llm.ngram_join import ngram_join
from marketlake.llm.secret_scan import secret_scan
from marketlake.llm.sentencepiece_codec import encode_pieces
from marketlake.llm.sharding import shard_by_bytes
from marketlake.llm.token_files import token_index, write_token_files
from marketlake.llm.toxicity import toxicity
from marketlake.session import scratch_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text that occurs more than once, blanks aside."""
    return exact_dedup(documents(spark, folder))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and rights notices named in each document."""
    return license_scan(documents(spark, folder))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    return secret_scan(documents(spark, folder))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near-equal bytes, copies of a text together."""
    return (shard_by_bytes(documents(spark, folder))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that earlier documents have."""
    return line_dedup(documents(spark, folder)).select("doc_id", "n_repeated", "text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from each document so that sources reach their targets."""
    return mix_sources(documents(spark, folder))


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by a checksum of its id, from which nothing is learnt."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = 40_000) -> DataFrame:
    """``doc_id, text, toxic`` of the documents that a toxicity scorer learns from.

    Where more than ``most`` are labelled, a hash of the id picks that many, so the picked
    labels can be sent to the texts instead of moving all texts to their labels.
    """
    labels = labels.select("doc_id", "toxic").filter("toxic is not null").filter(~held_out())
    picked = labels.orderBy(F.xxhash64(F.lit("learn"), "doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be toxic, with the labelled documents most like it."""
    docs = documents(spark, folder)
    labelled = labelled_texts(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity(docs, labelled).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours")


def shared_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nine in ten of their three-word sequences in common."""
    return ngram_join(documents(spark, folder), words=3, percent=90)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that are almost the same, and the one to keep of each."""
    return embedding_dedup(spark.read.parquet(f"{folder}/embeddings.parquet"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its text."""
    return encode_pieces(documents(spark, folder).select("doc_id", "text"), decoded_col="decoded").select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary files and list what stands where in them."""
    path = scratch_path(spark, "tokens")
    write_token_files(documents(spark, folder), path)
    return token_index(spark, path)


def middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their middle moved to the end, with digests of the new texts and of those restored from them."""
    made = fill_in_middle(documents(spark, folder).select("doc_id", "text"))
    return frame_digests(made).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
