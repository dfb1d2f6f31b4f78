"""Cosine top-k search of chunk vectors for a table of question vectors.

Exact search never materializes the question-chunk pairs.  A question set
whose size is checked to fit a broadcast budget is broadcast, and each task
scores its own chunk partition, so the chunk vectors never move.  Larger
question sets are read as a stream: chunk vectors are hashed into ``slots``,
every slot is sent all questions, and its chunks are sorted before them.  A
task holds one slot's chunks and one batch of questions at a time, however many
questions there are.  The shuffle is ``N + Q * slots`` rows; ``blocks`` above one
deal the questions of a slot to several tasks, which each get its chunks.  NumPy
compares them in tiles of a fixed size and keeps only each question's k best.
Spark sorts the chunks by id, so that tiles are slices of the batches as they
came, and of a broadcast set's chunks a task holds one batch at a time.
The per-question candidates of all slots (``slots * k`` rows) are then ranked by
a window.  Metadata is joined after ranking, to k rows per question.

Per-question filters (the article's ticker, a publication window) are applied
inside the cell before ranking, so filtering happens before top-k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import clamp
from marketlake.functions.text import normalize_ticker, ustrip
from marketlake.session import ship_package

DEFAULT_K = 5
MAX_K = 10

# Chunk rows ranked together in one task.
CHUNKS_PER_SLOT = 50_000
# Questions and chunks compared in one NumPy matrix product (512K doubles = 4 MB; a few such arrays exist at a time).
TILE_QUESTIONS = 256
TILE_CHUNKS = 2_048
# Largest question set (count x dimensions x 8 bytes, and its k best) broadcast instead of shuffled.
BROADCAST_QUESTION_BYTES = 64 * 1024 * 1024

RESULT_COLUMNS = ["query_id", "rank", "chunk_id", "article_id", "ticker", "title", "article_url",
                  "published_utc", "chunk_text", "distance"]

_EXCLUDED = 1.0e9   # sort key of candidates a question's filters reject
_NO_DISTANCE = 1.0e6  # sort key of candidates without a distance (ranked last)

CANDIDATE_SCHEMA = "query_id bigint, chunk_id string, distance double"


def answerable(requests: DataFrame) -> DataFrame:
    """Requests with a non-blank question and a vector, with k clamped to 1..10 (5 when null)."""
    k = clamp(F.coalesce(F.col("top_k"), F.lit(DEFAULT_K)), 1, MAX_K)
    return (requests.where(F.col("query").isNotNull() & (ustrip("query") != "")
                           & F.col("query_embedding").isNotNull())
                    .withColumn("k", k.cast("int")))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests that cannot be answered, with the reason."""
    reason = (F.when(F.col("query").isNull() | (ustrip("query") == ""), F.lit("query is required"))
               .when(F.col("query_embedding").isNull(), F.lit("query vector is missing")))
    return requests.select("query_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def search_questions(requests: DataFrame, use_ticker: bool, use_dates: bool) -> DataFrame:
    """Answerable requests in the shape the scan consumes, filters switched on or off."""
    req = answerable(requests)
    ticker = normalize_ticker("ticker") if use_ticker else F.lit(None).cast("string")
    after = F.col("published_after") if use_dates else F.lit(None).cast("timestamp")
    before = F.col("published_before") if use_dates else F.lit(None).cast("timestamp")
    return req.select("query_id", "k", F.col("query_embedding").alias("qvec"),
                      ticker.alias("f_ticker"), after.alias("f_after"), before.alias("f_before"))


def search_candidates(chunks: DataFrame, arts: DataFrame | None = None) -> DataFrame:
    """Chunk vectors, with their article's ticker and publication time when filters need them."""
    base = chunks.select(F.col("id").alias("chunk_id"), "article_id", F.col("embedding").alias("cvec"))
    if arts is None:
        return base.select("chunk_id", "cvec", F.lit(None).cast("string").alias("a_ticker"),
                           F.lit(None).cast("timestamp").alias("a_published"), F.lit(False).alias("a_exists"))
    meta = arts.select(F.col("id").alias("article_id"), F.col("ticker").alias("a_ticker"),
                       F.col("published_utc").alias("a_published"), F.lit(True).alias("a_exists"))
    return (base.join(meta, "article_id", "left")
                .select("chunk_id", "cvec", "a_ticker", "a_published",
                        F.coalesce("a_exists", F.lit(False)).alias("a_exists")))


def _matrices(vectors: pa.ListArray) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each size of vector: which ones have it, these as the rows of a matrix, and their norms."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    found = {}
    for d in np.unique(sizes[sizes > 0]):
        has = sizes == d
        matrix = vectors.filter(pa.array(has)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, int(d))
        found[int(d)] = has, matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return found


def _distances(questions: pa.ListArray, chunks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]], n_chunks: int) -> np.ndarray:
    """Cosine distances of questions and the ``_matrices`` of chunks; ``_NO_DISTANCE`` for other sizes and zero norms."""
    out = None
    for d, (q_has, qmat, qn) in _matrices(questions).items():
        if d not in chunks:
            continue
        c_has, cmat, cn = chunks[d]
        block = qmat @ cmat.T
        with np.errstate(divide="ignore", invalid="ignore"):
            block /= qn[:, None] * cn[None, :]
        np.subtract(1.0, block, out=block)
        block[~np.isfinite(block)] = _NO_DISTANCE
        if block.shape == (len(questions), n_chunks):
            return block
        if out is None:
            out = np.full((len(questions), n_chunks), _NO_DISTANCE)
        out[np.ix_(q_has, c_has)] = block
    return np.full((len(questions), n_chunks), _NO_DISTANCE) if out is None else out


def _allowed(questions: pa.RecordBatch, chunks: pa.RecordBatch) -> np.ndarray | None:
    """Which chunks each question's filters let through; None if no question has any."""
    allowed = None
    exists = chunks["a_exists"].to_numpy(zero_copy_only=False)
    names = questions["f_ticker"].drop_null().unique()
    if len(names):
        wanted = pc.index_in(questions["f_ticker"], names, skip_nulls=True).fill_null(-1).to_numpy()
        ticker = pc.index_in(chunks["a_ticker"], names, skip_nulls=True).fill_null(-2).to_numpy()
        allowed = (wanted[:, None] == np.where(exists, ticker, -2)) | (wanted < 0)[:, None]
    published = chunks["a_published"]
    dated = exists & published.is_valid().to_numpy(zero_copy_only=False)
    published = published.fill_null(0).to_numpy()
    for name, within in (("f_after", np.greater_equal), ("f_before", np.less_equal)):
        bound = questions[name]
        if bound.null_count < len(bound):
            ok = (within(published, bound.fill_null(0).to_numpy()[:, None]) & dated) | bound.is_null().to_numpy(zero_copy_only=False)[:, None]
            allowed = ok if allowed is None else allowed & ok
    return allowed


class _Best:
    """The k best chunks so far of a tile of questions.

    Chunks are added in the order of their ids: of equal distances the smaller id wins, which came first.
    """

    def __init__(self, questions: pa.RecordBatch) -> None:
        self.questions = questions
        self.ks = questions["k"].to_numpy()
        shape = len(self.ks), int(self.ks.max())
        self.key, self.pos = np.full(shape, _EXCLUDED), np.full(shape, -1)

    def add(self, tile: pa.RecordBatch, matrices: dict, start: int) -> None:
        """Compare the chunks of ``tile``, the first of which is number ``start``; ``matrices`` are those of its vectors."""
        n, kmax = self.key.shape
        key = _distances(self.questions["qvec"], matrices, len(tile))
        allowed = _allowed(self.questions, tile)
        if allowed is not None:
            key[~allowed] = _EXCLUDED
        near = key < self.key[:, -1:]
        if kmax < len(tile) and np.count_nonzero(near) > 2 * n * kmax:
            near &= key <= np.partition(key, kmax - 1, axis=1)[:, kmax - 1:kmax]
        rows, cols = np.nonzero(near)
        if not len(rows):
            return
        row = np.concatenate([np.repeat(np.arange(n), kmax), rows])
        keys = np.concatenate([self.key.ravel(), key[rows, cols]])
        pos = np.concatenate([self.pos.ravel(), start + cols])
        order = np.lexsort((pos, keys, row))
        first = np.searchsorted(row[order], np.arange(n))
        order = order[first[:, None] + np.arange(kmax)]
        self.key, self.pos = keys[order], pos[order]

    def found(self, ids: pa.Array) -> pa.RecordBatch:
        """The best as rows; ``ids`` are those of all chunks added."""
        row, slot = np.nonzero((self.key < _EXCLUDED) & (np.arange(self.key.shape[1]) < self.ks[:, None]))
        distance = self.key[row, slot]
        return pa.RecordBatch.from_arrays(
            [self.questions["query_id"].take(pa.array(row)), ids.take(pa.array(self.pos[row, slot])),
             pa.array(distance, mask=distance == _NO_DISTANCE)], names=["query_id", "chunk_id", "distance"])


def _tiles(rows: pa.Table | pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``size`` rows, without a copy."""
    for batch in rows.to_batches() if isinstance(rows, pa.Table) else [rows]:
        for lo in range(0, len(batch), size):
            yield batch.slice(lo, size)


def _add(best: list[_Best], part: pa.RecordBatch, start: int) -> None:
    """Compare the chunks of ``part`` with all tiles of questions; their vectors are converted once."""
    matrices = _matrices(part["cvec"])
    for b in best:
        b.add(part, matrices, start)


def score_cell(questions: pa.Table, chunks: pa.Table) -> Iterator[pa.RecordBatch]:
    """Each question's k best candidates in one cell, by (distance, chunk id); ``chunks`` are in the order of their ids.

    Rejected candidates are dropped; candidates without a distance (size
    mismatch, zero norm) rank after all others.
    """
    if not len(chunks):
        return
    ids = pa.concat_arrays(chunks["chunk_id"].chunks)
    best, start = [_Best(tile) for tile in _tiles(questions, TILE_QUESTIONS)], 0
    for part in _tiles(chunks, TILE_CHUNKS):
        _add(best, part, start)
        start += len(part)
    yield from (b.found(ids) for b in best)


def score_batches(questions: pa.Table, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each question's k best of every ``CHUNKS_PER_SLOT`` chunks or so, which come in the order of their ids.

    Only the best so far and the chunks' ids outlast a batch.
    """
    best: list[_Best] = []
    ids: list[pa.Array] = []
    held = 0
    for batch in batches:
        if held and held + len(batch) > CHUNKS_PER_SLOT:
            yield from (b.found(pa.concat_arrays(ids)) for b in best)
            best, ids, held = [], [], 0
        best = best or [_Best(tile) for tile in _tiles(questions, TILE_QUESTIONS)]
        for part in _tiles(batch, TILE_CHUNKS):
            _add(best, part, held)
            held += len(part)
        # A copy, since a column keeps all memory of its batch.
        ids.append(pa.concat_arrays([batch["chunk_id"], batch["chunk_id"].slice(0, 0)]))
    if held:
        yield from (b.found(pa.concat_arrays(ids)) for b in best)


def broadcast_top_k(questions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Top-k with the (size-checked) questions broadcast: chunk vectors are never shuffled.

    Every task scores its own chunk partition against all questions, batch by
    batch, and emits at most k rows per question for every ``CHUNKS_PER_SLOT``
    chunks; only those candidates are shuffled.
    """
    local = questions.select("query_id", "k", "qvec", "f_ticker", F.unix_micros("f_after").alias("f_after"),
                             F.unix_micros("f_before").alias("f_before")).toArrow()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, local.schema) as out:
        out.write_table(local)
    # As plain bytes, which every task reads in place.
    bc = questions.sparkSession.sparkContext.broadcast(sink.getvalue().to_pybytes())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return score_batches(pa.ipc.open_stream(pa.py_buffer(bc.value)).read_all(), batches)

    rows = candidates.select("chunk_id", "cvec", "a_ticker", F.unix_micros("a_published").alias("a_published"), "a_exists")
    return rows.sortWithinPartitions("chunk_id").mapInArrow(score, CANDIDATE_SCHEMA)


def _score_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score rows that are sorted by cell, with the chunks of each cell before its questions."""
    cell, held = None, []
    for batch in batches:
        if not len(batch):
            continue
        parts = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("slot", "block", "asked")], axis=1)
        starts = np.flatnonzero(np.any(parts[1:] != parts[:-1], axis=1)) + 1
        for lo, hi in zip([0, *starts], [*starts, len(batch)]):
            *key, asked = parts[lo].tolist()
            if key != cell:
                cell, held = key, []
            rows = pa.Table.from_batches([batch.slice(lo, hi - lo)])
            if not asked:
                held.append(rows.select(["chunk_id", "vec", "ticker", "since", "a_exists"])
                            .rename_columns(["chunk_id", "cvec", "a_ticker", "a_published", "a_exists"]))
            elif held:
                questions = (rows.select(["query_id", "k", "vec", "ticker", "since", "until"])
                             .rename_columns(["query_id", "k", "qvec", "f_ticker", "f_after", "f_before"]))
                yield from score_cell(questions, pa.concat_tables(held))


def streamed_top_k(questions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each question's k best candidates in every cell (``slot, block``) that both sides name.

    A task holds the candidates of one cell and reads its questions batch by batch.
    """
    none = F.lit(None)
    asked = questions.select(
        "slot", "block", F.lit(True).alias("asked"), "query_id", "k", none.cast("string").alias("chunk_id"),
        F.col("qvec").alias("vec"), F.col("f_ticker").alias("ticker"), F.unix_micros("f_after").alias("since"),
        F.unix_micros("f_before").alias("until"), F.lit(False).alias("a_exists"))
    held = candidates.select(
        "slot", "block", F.lit(False).alias("asked"), none.cast("bigint").alias("query_id"), none.cast("int").alias("k"),
        "chunk_id", F.col("cvec").alias("vec"), F.col("a_ticker").alias("ticker"),
        F.unix_micros("a_published").alias("since"), none.cast("bigint").alias("until"), "a_exists")
    return (held.unionByName(asked).repartition("slot", "block").sortWithinPartitions("slot", "block", "asked", "chunk_id")
                .mapInArrow(_score_stream, CANDIDATE_SCHEMA))


def exact_top_k(questions: DataFrame, candidates: DataFrame, n_chunks=None,
                slots: int | None = None, blocks: int | None = None) -> DataFrame:
    """Each question's k nearest allowed candidates: ``query_id, rank, chunk_id, distance``.

    When the questions fit ``BROADCAST_QUESTION_BYTES`` (checked from their
    count and largest vector) they are broadcast and the chunks stay where
    they are.  Otherwise ``slots`` defaults to a number derived from the row
    count, so that a task holds about ``CHUNKS_PER_SLOT`` chunks, and ``blocks`` to one.
    """
    spark = questions.sparkSession
    ship_package(spark)
    if slots is None and blocks is None:
        size = questions.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("qvec")).alias("d")).first()
        if size["n"] == 0:
            return spark.createDataFrame([], "query_id bigint, chunk_id string, distance double, rank int")
        if size["n"] * (max(size["d"] or 0, 1) + 2 * MAX_K) * 8 <= BROADCAST_QUESTION_BYTES:
            scored = broadcast_top_k(questions, candidates)
            return _rank(scored, questions)
    if slots is None:
        if n_chunks is None:
            n_chunks = candidates.count()
        elif callable(n_chunks):
            n_chunks = n_chunks()
        slots = max(spark.sparkContext.defaultParallelism, math.ceil(n_chunks / CHUNKS_PER_SLOT), 1)
    blocks = blocks or 1
    cand = (candidates.withColumn("slot", F.pmod(F.xxhash64("chunk_id"), F.lit(slots)).cast("int"))
                      .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    ques = (questions.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
                     .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))))
    scored = streamed_top_k(ques, cand)
    return _rank(scored, questions)


def _rank(scored: DataFrame, questions: DataFrame) -> DataFrame:
    """Rank each question's candidates and keep its first k."""
    w = Window.partitionBy("query_id").orderBy(F.col("distance").asc_nulls_last(), F.col("chunk_id"))
    ranked = scored.withColumn("rank", F.row_number().over(w))
    return (ranked.join(questions.select("query_id", "k"), "query_id")
                  .where(F.col("rank") <= F.col("k")).drop("k"))


def attach_metadata(ranked: DataFrame, chunks: DataFrame, arts) -> DataFrame:
    """Chunk text and article metadata for the ranked rows (orphans keep nulls).

    The ranked rows are few (k per question), so both joins are arranged for
    the small side to be broadcast at run time: an inner join to the chunks
    (every ranked id is a chunk), and a semi join that cuts the articles down
    to the ones needed before the outer join that keeps orphans.

    ``arts`` is the articles table, or a function that returns the articles
    of a given ``id`` table; the function form lets the caller cut its input
    down to the needed ids before it picks one version per article.
    """
    c = chunks.select(F.col("id").alias("chunk_id"), "article_id", "chunk_text")
    with_text = ranked.join(c, "chunk_id", "inner")
    ids = with_text.select(F.col("article_id").alias("id")).distinct()
    found = arts(ids) if callable(arts) else arts.join(ids, "id", "left_semi")
    needed = found.select(F.col("id").alias("article_id"), "ticker", "title", "article_url", "published_utc")
    return with_text.join(needed, "article_id", "left").select(*RESULT_COLUMNS)


def semantic_search(requests: DataFrame, chunks: DataFrame, arts: DataFrame,
                    use_ticker: bool = False, use_dates: bool = False,
                    slots: int | None = None, blocks: int | None = None,
                    articles_of=None) -> DataFrame:
    """The k nearest chunks of every answerable request, with article metadata.

    ``articles_of`` optionally returns the articles of an ``id`` table, so
    only the winners' articles are built (see ``attach_metadata``).
    """
    questions = search_questions(requests, use_ticker, use_dates)
    candidates = search_candidates(chunks, arts if (use_ticker or use_dates) else None)
    # Counted only if the blocked path needs it; the plain count prunes to no columns.
    ranked = exact_top_k(questions, candidates, n_chunks=chunks.count, slots=slots, blocks=blocks)
    return attach_metadata(ranked, chunks, articles_of or arts)


def semantic_search_ticker(requests: DataFrame, chunks: DataFrame, arts: DataFrame, **kw) -> DataFrame:
    """Nearest chunks among those whose article has the request's ticker."""
    req = requests.where(F.col("ticker").isNotNull() & (ustrip("ticker") != ""))
    return semantic_search(req, chunks, arts, use_ticker=True, use_dates=False, **kw)


def semantic_search_dated(requests: DataFrame, chunks: DataFrame, arts: DataFrame, **kw) -> DataFrame:
    """Nearest chunks among articles published within the request's bounds (inclusive)."""
    req = requests.where(F.col("published_after").isNotNull() | F.col("published_before").isNotNull())
    return semantic_search(req, chunks, arts, use_ticker=False, use_dates=True, **kw)


def research_search(requests: DataFrame, chunks: DataFrame, arts: DataFrame, **kw) -> DataFrame:
    """Every request answered with its own ticker and date filters applied."""
    return semantic_search(requests, chunks, arts, use_ticker=True, use_dates=True, **kw)


def article_vector_search(requests: DataFrame, vectors: DataFrame, arts: DataFrame) -> DataFrame:
    """Every request answered with the articles whose own vectors are nearest it.

    A request's ticker and dates are compared with those stored beside the vectors.
    """
    candidates = vectors.select(F.col("id").alias("chunk_id"), F.col("embedding").alias("cvec"), F.col("ticker").alias("a_ticker"),
                                F.col("published_utc").alias("a_published"), F.lit(True).alias("a_exists"))
    ranked = exact_top_k(search_questions(requests, use_ticker=True, use_dates=True), candidates, n_chunks=vectors.count)
    found = ranked.select("query_id", "rank", F.col("chunk_id").alias("id"), "distance")
    return (found.join(vectors.select("id", "ticker", "title", "published_utc"), "id")
            .join(arts.select("id", "article_url"), "id", "left")
            .select("query_id", "rank", "id", "ticker", "title", "article_url", "published_utc", "distance"))
