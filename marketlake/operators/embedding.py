"""Text embedding with a pluggable batch encoder, and vector size checks.

The encoder runs inside an iterator pandas UDF: it is built once per task and
fed Arrow batches.  The default encoder is signed feature hashing of word
tokens (Weinberger et al., 2009) on MD5: lexical, deterministic and
dependency-free, under its own model name.  A neural encoder with the same
``name / dim / encode`` shape can be passed instead.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.session import ship_package

HASHING_MODEL = "feature-hashing-md5-384"

# Sizes of the vectors the known models produce; names must match exactly.
MODEL_DIMENSIONS = {
    "sentence-transformers/all-MiniLM-L6-v2": 384,
    "sentence-transformers/all-MiniLM-L12-v2": 384,
    "sentence-transformers/all-mpnet-base-v2": 768,
    "sentence-transformers/paraphrase-multilingual-mpnet-base-v2": 768,
    "BAAI/bge-small-en-v1.5": 384,
    "BAAI/bge-base-en-v1.5": 768,
    "BAAI/bge-large-en-v1.5": 1024,
    "text-embedding-3-small": 1536,
    "text-embedding-3-large": 3072,
}

_TOKEN = re.compile(r"\w+", re.UNICODE)


class HashingEncoder:
    """Signed feature hashing of lower-cased word tokens, L2-normalized."""

    def __init__(self, dim: int = 384, name: str = HASHING_MODEL) -> None:
        self.dim = dim
        self.name = name

    def encode_one(self, text: str | None) -> np.ndarray:
        vec = np.zeros(self.dim, dtype=np.float64)
        if text:
            for tok in _TOKEN.findall(text.lower()):
                d = hashlib.md5(tok.encode("utf-8")).digest()
                idx = int.from_bytes(d[:4], "little") % self.dim
                vec[idx] += 1.0 if d[4] & 1 == 0 else -1.0
        norm = np.linalg.norm(vec)
        if norm > 0:
            vec /= norm
        return vec.astype(np.float32)

    def encode(self, texts: pd.Series) -> pd.Series:
        return texts.map(self.encode_one)


def embed_column(text: Column, encoder_factory: Callable[[], object] = HashingEncoder) -> Column:
    """A vector column computed from ``text`` by the encoder, batch by batch."""
    from pyspark.sql import SparkSession
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    @F.pandas_udf("array<float>")
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_factory()
        for s in batches:
            yield encoder.encode(s)

    return _embed(text)


def encoder_name(encoder_factory: Callable[[], object] = HashingEncoder) -> str:
    return encoder_factory().name


def embed_articles(texts: DataFrame, now: dt.datetime,
                   encoder_factory: Callable[[], object] = HashingEncoder) -> DataFrame:
    """One vector per article of ``embedding_text``, with model name and time."""
    return texts.select("id", "ticker", "title", "published_utc",
                        embed_column(F.col("text"), encoder_factory).alias("embedding"),
                        F.lit(encoder_name(encoder_factory)).alias("model_name"),
                        F.lit(now).cast("timestamp").alias("embedded_at"))


def embed_chunks(chunks: DataFrame, ticker_of: DataFrame, now: dt.datetime,
                 encoder_factory: Callable[[], object] = HashingEncoder) -> DataFrame:
    """One vector per chunk, with chunk id, article ticker, model name and time.

    ``ticker_of`` maps ``article_id`` to ``ticker``.
    """
    return (chunks.join(ticker_of, "article_id", "left")
            .select("id", "article_id", "ticker", F.col("chunk_index").cast("int").alias("chunk_index"),
                    "chunk_text",
                    embed_column(F.col("chunk_text"), encoder_factory).alias("embedding"),
                    F.lit(encoder_name(encoder_factory)).alias("model_name"),
                    F.lit(now).cast("timestamp").alias("embedded_at")))


def embed_queries(requests: DataFrame, encoder_factory: Callable[[], object] = HashingEncoder) -> DataFrame:
    """Question vectors from the same encoder as the corpus."""
    return requests.select("query_id", "query",
                           embed_column(F.col("query"), encoder_factory).alias("query_embedding"),
                           F.lit(encoder_name(encoder_factory)).alias("model_name"))


def _model_map() -> Column:
    pairs = []
    for name, dim in MODEL_DIMENSIONS.items():
        pairs += [F.lit(name), F.lit(dim)]
    return F.create_map(*pairs)


def embedding_dimension_check(vectors: DataFrame) -> DataFrame:
    """Each vector's size against its model's: ``ok``, ``wrong_size`` or ``unknown_model``."""
    expected = F.try_element_at(_model_map(), F.col("model_name"))
    dim = F.size("embedding")
    status = (F.when(expected.isNull(), F.lit("unknown_model"))
               .when(dim != expected, F.lit("wrong_size"))
               .otherwise(F.lit("ok")))
    return vectors.select("id", "model_name", dim.cast("int").alias("dimension"),
                          expected.cast("int").alias("expected_dim"), status.alias("status"))
