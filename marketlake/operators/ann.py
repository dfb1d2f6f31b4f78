"""Approximate cosine search with an inverted-file index (Jégou et al., 2011).

Index: spherical k-means on unit vectors, run to a fixed point - every
centroid is the normalized mean of its cell, every vector sits in the cell
of its best centroid (ties to the lower cell) and no cell is empty.  Each
iteration is one distributed pass: tasks assign their vectors against the
broadcast centroids (``cells x dim`` values, bounded by the parameter) and
emit per-cell partial sums; a group-by combines them.  Vectors are written
grouped by cell.

Search: each question probes its nearest cells (at least ``nprobe``, more
until the probed cells hold ``k`` vectors), and only those cells are scored
exactly by the same cell scorer as exact search.  Large cells are split into
sub-slots so a crowded cell never lands in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.vectors import vector_norm
from marketlake.operators import search
from marketlake.session import scratch_path, ship_package

DEFAULT_CELLS = 64
DEFAULT_DIM = 384
DEFAULT_NPROBE = 16
MAX_ITERATIONS = 200
# Vectors turned into one NumPy matrix at a time.
PIECE_ROWS = 2_048


class AnnIndex:
    """Paths and shape of a built index."""

    def __init__(self, vectors_path: str, centroids: np.ndarray, cell_sizes: np.ndarray, dim: int) -> None:
        self.vectors_path = vectors_path
        self.centroids = centroids
        self.cell_sizes = cell_sizes
        self.dim = dim

    def assignments(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.vectors_path).select("id", "cell")

    def vectors(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.vectors_path)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``PIECE_ROWS`` at a time, without a copy."""
    for batch in batches:
        for lo in range(0, len(batch), PIECE_ROWS):
            yield batch.slice(lo, PIECE_ROWS)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one size as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(vectors), -1)


def _vectors(matrix: np.ndarray) -> pa.ListArray:
    n, dim = matrix.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype="int32") * dim, pa.array(matrix.ravel()))


def unit_vectors(chunks: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Chunk vectors of exactly ``dim`` values and non-zero norm, scaled to unit length."""
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _pieces(batches):
            m = _matrix(rows["embedding"])
            norms = np.linalg.norm(m, axis=1)
            keep = norms > 0
            rows = rows.filter(pa.array(keep))
            yield pa.RecordBatch.from_arrays([rows["id"], rows["embedding"], _vectors(m[keep] / norms[keep, None])],
                                             names=["id", "embedding", "unit"])

    sized = chunks.where(F.size("embedding") == dim).select("id", "embedding")
    return sized.mapInArrow(scale, "id string, embedding array<float>, unit array<double>")


def _assign(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(matrix @ centroids.T, axis=1)


def _partial_sums(spark: SparkSession, vectors: DataFrame, centroids: np.ndarray) -> pd.DataFrame:
    """Per-cell vector sums and counts for the current centroids (one distributed pass)."""
    bc = spark.sparkContext.broadcast(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cents = bc.value
        acc = np.zeros_like(cents)
        cnt = np.zeros(len(cents), dtype=np.int64)
        for rows in _pieces(batches):
            m = _matrix(rows["unit"])
            cells = _assign(m, cents)
            np.add.at(acc, cells, m)
            cnt += np.bincount(cells, minlength=len(cents))
        nz = np.nonzero(cnt)[0]
        yield pa.RecordBatch.from_arrays([pa.array(nz.astype("int32")), pa.array(cnt[nz]), _vectors(acc[nz])],
                                         names=["cell", "n", "total"])

    partial = vectors.select("unit").mapInArrow(sums, "cell int, n bigint, total array<double>")

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.sum(np.stack(pdf["total"].to_numpy()), axis=0)
        return pd.DataFrame({"cell": [int(pdf["cell"].iloc[0])], "n": [int(pdf["n"].sum())],
                             "total": [total.tolist()]})

    out = partial.groupBy("cell").applyInPandas(combine, "cell int, n bigint, total array<double>")
    rows = out.toPandas()
    bc.unpersist()
    return rows


def build_index(spark: SparkSession, chunks: DataFrame, cells: int = DEFAULT_CELLS,
                dim: int = DEFAULT_DIM, path: str | None = None) -> AnnIndex:
    """Spherical k-means over the chunk vectors, written grouped by cell."""
    ship_package(spark)
    base = path or scratch_path(spark, "ann-index")
    unit_path = f"{base}/unit"
    unit_vectors(chunks, dim).write.mode("overwrite").parquet(unit_path)
    vectors = spark.read.parquet(unit_path)
    distinct = vectors.select("unit").distinct().withColumn("_h", F.xxhash64("unit"))
    # Only whether there are fewer distinct vectors than cells matters.
    c = distinct.limit(cells).count()
    if c == 0:
        raise ValueError("no usable vectors to index")
    centroids = _kmeans_start(vectors, distinct, c)
    for _ in range(MAX_ITERATIONS):
        rows = _partial_sums(spark, vectors, centroids)
        new = centroids.copy()
        sizes = np.zeros(c, dtype=np.int64)
        for cell, n, total in zip(rows["cell"], rows["n"], rows["total"]):
            t = np.asarray(total, dtype=np.float64)
            norm = np.linalg.norm(t)
            sizes[cell] = n
            if norm > 0:
                new[cell] = t / norm
        empty = np.nonzero(sizes == 0)[0]
        if len(empty):
            new = _reseed(spark, vectors, new, empty)
            centroids = new
            continue
        if np.max(np.abs(new - centroids)) <= 1e-12:
            centroids = new
            break
        centroids = new
    else:
        raise RuntimeError(f"the index's cells still change after {MAX_ITERATIONS} rounds")
    bc = spark.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cents = bc.value
        for rows in _pieces(batches):
            cells = _assign(_matrix(rows["unit"]), cents).astype("int32")
            yield pa.RecordBatch.from_arrays([rows["id"], rows["embedding"], pa.array(cells)], names=["id", "embedding", "cell"])

    assigned = vectors.mapInArrow(assign, "id string, embedding array<float>, cell int")
    vec_path = f"{base}/vectors"
    assigned.repartition("cell").write.mode("overwrite").partitionBy("cell").parquet(vec_path)
    sizes_df = spark.read.parquet(vec_path).groupBy("cell").count().toPandas()
    sizes = np.zeros(len(centroids), dtype=np.int64)
    sizes[sizes_df["cell"].to_numpy()] = sizes_df["count"].to_numpy()
    cent_pdf = pd.DataFrame({"cell": np.arange(len(centroids), dtype="int32"),
                             "centroid": [r.tolist() for r in centroids], "size": sizes})
    spark.createDataFrame(cent_pdf, "cell int, centroid array<double>, size bigint") \
        .write.mode("overwrite").parquet(f"{base}/centroids")
    return AnnIndex(vec_path, centroids, sizes, dim)


def _kmeans_start(vectors: DataFrame, distinct: DataFrame, c: int) -> np.ndarray:
    """Starting centroids from MLlib's cosine k-means (JVM iterations, k-means|| seeding).

    The refinement loop then only has to finish the last few exact steps.
    Falls back to hash-chosen distinct vectors when MLlib returns fewer centers.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    feats = vectors.select(array_to_vector("unit").alias("features"))
    model = KMeans(k=c, distanceMeasure="cosine", maxIter=30, tol=1e-9, seed=17).fit(feats)
    centers = np.stack([np.asarray(x, dtype=np.float64) for x in model.clusterCenters()])
    if len(centers) < c:
        seeds = distinct.orderBy("_h", "unit").limit(c).select("unit").toPandas()
        extra = np.stack(seeds["unit"].to_numpy()).astype(np.float64)
        centers = np.vstack([centers, extra[: c - len(centers)]])
    norms = np.linalg.norm(centers, axis=1, keepdims=True)
    norms[norms == 0] = 1.0
    return centers / norms


def _reseed(spark: SparkSession, vectors: DataFrame, centroids: np.ndarray, empty: np.ndarray) -> np.ndarray:
    """Move empty cells' centroids onto the vectors that fit their own cell worst."""
    bc = spark.sparkContext.broadcast(centroids)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cents = bc.value
        for rows in _pieces(batches):
            best = np.max(_matrix(rows["unit"]) @ cents.T, axis=1)
            yield pa.RecordBatch.from_arrays([rows["unit"], pa.array(best)], names=["unit", "fit"])

    worst = (vectors.select("unit").mapInArrow(fit, "unit array<double>, fit double")
                    .dropDuplicates(["unit"]).orderBy("fit", F.xxhash64("unit")).limit(len(empty)).toPandas())
    out = centroids.copy()
    for cell, vec in zip(empty, worst["unit"]):
        out[cell] = np.asarray(vec, dtype=np.float64)
    bc.unpersist()
    return out


def probe_cells(questions: pd.DataFrame, centroids: np.ndarray, sizes: np.ndarray,
                nprobe: int) -> pd.DataFrame:
    """Cells each question scores: its ``nprobe`` nearest, extended until they hold k vectors."""
    out_q, out_c = [], []
    for qid, k, vec in zip(questions["query_id"], questions["k"], questions["qvec"]):
        v = np.asarray(vec, dtype=np.float64)
        order = np.argsort(-(centroids @ v), kind="stable")
        held = 0
        for rank, cell in enumerate(order):
            if rank >= nprobe and held >= k:
                break
            out_q.append(qid)
            out_c.append(int(cell))
            held += int(sizes[cell])
    return pd.DataFrame({"query_id": pd.Series(out_q, dtype="int64"), "cell": pd.Series(out_c, dtype="int32")})


def ann_top_k(spark: SparkSession, questions: DataFrame, index: AnnIndex,
              nprobe: int = DEFAULT_NPROBE) -> DataFrame:
    """``query_id, rank, chunk_id, distance`` from the probed cells of each question."""
    ship_package(spark)
    cents = spark.sparkContext.broadcast(index.centroids)
    sizes = index.cell_sizes

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _pieces(batches):
            yield pa.RecordBatch.from_pandas(probe_cells(rows.to_pandas(), cents.value, sizes, nprobe), preserve_index=False)

    usable = (F.size("qvec") == index.dim) & (vector_norm("qvec") > 0)
    good = questions.where(usable)
    probed = good.select("query_id", "k", "qvec").mapInArrow(probes, "query_id bigint, cell int")
    subs = {int(c): max(1, math.ceil(int(s) / search.CHUNKS_PER_SLOT)) for c, s in enumerate(sizes)}
    sub_of = F.create_map(*[x for c, n in subs.items() for x in (F.lit(c), F.lit(n))])
    vec = (index.vectors(spark)
           .withColumn("sub", F.pmod(F.xxhash64("id"), F.element_at(sub_of, F.col("cell"))).cast("int"))
           .select(F.col("cell").alias("slot"), F.col("sub").alias("block"), F.col("id").alias("chunk_id"),
                   F.col("embedding").alias("cvec"), F.lit(None).cast("string").alias("a_ticker"),
                   F.lit(None).cast("timestamp").alias("a_published"), F.lit(False).alias("a_exists")))
    ques = (probed.join(good, "query_id")
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.element_at(sub_of, F.col("cell")) - 1)))
            .select(F.col("cell").alias("slot"), "block", "query_id", "k", "qvec", "f_ticker", "f_after",
                    "f_before"))
    scored = search.streamed_top_k(ques, vec)
    w = Window.partitionBy("query_id").orderBy(F.col("distance").asc_nulls_last(), F.col("chunk_id"))
    ranked = (scored.withColumn("rank", F.row_number().over(w))
                    .join(good.select("query_id", "k"), "query_id").where(F.col("rank") <= F.col("k"))
                    .drop("k"))
    return ranked


def ann_search(spark: SparkSession, requests: DataFrame, chunks: DataFrame, arts,
               index: AnnIndex, nprobe: int = DEFAULT_NPROBE) -> DataFrame:
    """Approximate k nearest chunks of every answerable request, with article metadata.

    Questions whose vector cannot be compared with the index (other size,
    zero norm) are answered by exact search, so every request gets its rows.
    ``arts`` is the articles table or a function of an ``id`` table, as in
    ``search.attach_metadata``.
    """
    questions = search.search_questions(requests, use_ticker=False, use_dates=False)
    usable = (F.size("qvec") == index.dim) & (vector_norm("qvec") > 0)
    approx = ann_top_k(spark, questions, index, nprobe)
    odd = questions.where(~usable)
    exact = search.exact_top_k(odd, search.search_candidates(chunks))
    return search.attach_metadata(approx.unionByName(exact), chunks, arts)


def recall_at_k(approx: DataFrame, exact: DataFrame) -> DataFrame:
    """Per-request share of exact chunk ids the approximate answer returned, and the mean."""
    e = exact.select("query_id", "chunk_id").withColumn("_e", F.lit(1))
    a = approx.select("query_id", "chunk_id").withColumn("_a", F.lit(1))
    per = (e.join(a, ["query_id", "chunk_id"], "left").groupBy("query_id")
            .agg((F.sum(F.coalesce("_a", F.lit(0))) / F.count(F.lit(1))).alias("recall")))
    return per


def recall_report(spark: SparkSession, requests: DataFrame, chunks: DataFrame, index: AnnIndex, nprobe: int = DEFAULT_NPROBE) -> DataFrame:
    """``query_id, expected, found, recall`` of every answerable request, against the exact search over all chunks.

    Chunks without a distance don't count; ``recall`` is null where none has one.
    """
    questions = search.search_questions(requests, use_ticker=False, use_dates=False)
    exact = search.exact_top_k(questions, search.search_candidates(chunks), n_chunks=chunks.count)
    approx = ann_top_k(spark, questions, index, nprobe).select("query_id", "chunk_id", F.lit(1).alias("hit"))
    counts = (exact.where("distance is not null").join(approx, ["query_id", "chunk_id"], "left")
              .groupBy("query_id").agg(F.count("*").cast("int").alias("expected"), F.count("hit").cast("int").alias("found")))
    both = [F.coalesce(c, F.lit(0)).alias(c) for c in ("expected", "found")]
    return questions.select("query_id").join(counts, "query_id", "left").select(
        "query_id", *both, (F.col("found") / F.col("expected")).alias("recall"))
