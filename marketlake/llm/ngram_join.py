"""Finding documents that share almost all of their word n-grams.

Documents are the rows and n-grams the columns of a sparse 0/1 matrix; the product of the
matrix with its transpose counts what two documents share.  Only parts of it can matter:

* Rows that are equal are multiplied once.
* Two sets whose Jaccard similarity is at least ``t`` share at least ``t`` times the larger
  one.  Put all columns in one order: the first ``size - t * size + 1`` columns of the two
  rows then have one in common.  Rows without such a column are never paired.

Any order gives the same links.  Here rare columns come first, judged by counts over all
documents, so that unrelated rows seldom meet.

Rows that meet are compared by sketches first: one bit for each of some counters, set when
an odd number of n-grams falls on it.  Two rows differ in at least as many n-grams as their
sketches differ in bits, so this discards pairs below the bound and never others.  What is
left forms small groups.  Within a group the product runs block by block on arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.links import block_pairs, roots
from marketlake.llm.shingles import mix, shingle_set
from marketlake.llm.staging import cut, tidy
from marketlake.session import ship_package

COUNTER_BITS = 18  # n-grams are counted in 2 ** COUNTER_BITS counters, shared by hash
SKETCH_BITS = 15  # a sketch has at most 2 ** SKETCH_BITS bits
BLOCK_SKETCHES = 1024  # sketches of rows with a common column that one task takes on each side
BLOCK_SHINGLES = 400_000  # n-grams and documents of a group that one task takes on each side
BLOCK_DOCS = 1024
COLUMNS = 2048  # columns multiplied at a time


def _count(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                s = shingle_set((text.as_py() or "").encode("utf-8", "surrogatepass"), words)
                np.add.at(counts, _counter(s), 1)
        used = np.flatnonzero(counts)
        for start in range(0, len(used), 100_000):
            part = used[start: start + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(counts[part])], ["counter", "n"])
    return run


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _commonness(texts: DataFrame, words: int) -> np.ndarray:
    """For each counter, from 0 (rarest) to 255, how common its n-grams are in all texts."""
    counted = texts.select("text").mapInArrow(tidy(_count(words)), "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    counts[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    return (np.searchsorted(np.sort(counts), counts) * 256 // len(counts)).astype(np.uint8)


def first_columns(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Where a sorted row can meet rows like it: its rarest n-grams, each with a size class.

    Two rows meet in the size class of the larger one, kept in the lowest six bits.
    """
    size = len(shingles)
    n = size - (size * percent + 99) // 100 + 1
    rarest = shingles[np.argsort(common[_counter(shingles)], kind="stable")[:n]] & ~np.uint64(63)
    return np.concatenate([rarest | np.uint64(c) for c in _size_classes(size, percent)]).view(np.int64)


def _size_classes(size: int, percent: int) -> range:
    own = size.bit_length()
    return range(own, own + 1 + (size * 100 >= percent << own))


def sketch(shingles: np.ndarray, percent: int) -> bytes:
    """Whether an odd number of n-grams falls on each counter, for the largest size class of a row."""
    bits = 1 << min(max(_size_classes(len(shingles), percent)[-1], 6), SKETCH_BITS)
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _rows(words: int, percent: int, common: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                sizes, digests, signs, sketches = [], [], [], []
                for text in batch.column(1):
                    s = shingle_set((text.as_py() or "").encode("utf-8", "surrogatepass"), words)
                    sizes.append(len(s))
                    two = mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64), mix(s + np.uint64(1)).sum(dtype=np.uint64)
                    digests.append(np.array(two, np.uint64).tobytes())
                    signs.append(first_columns(s, common.value, percent) if len(s) else np.empty(0, np.int64))
                    sketches.append(sketch(s, percent))
                ends = np.cumsum([0, *map(len, signs)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(signs))), pa.array(sketches, pa.binary())],
                    ["doc_id", "n_shingles", "digest", "signs", "sketch"])
    return run


def may_link(sizes: np.ndarray, sketches: list[bytes], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Connect rows whose sketches allow a link: a row, and others that such pairs reach from it."""
    width = min(map(len, sketches))  # folding a longer sketch gives the one with fewer counters
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, width // 8)) for x in sketches])
    left, start, front = np.arange(len(sizes)), 0, []
    while len(left):
        if not front:
            start, left = left[0], left[1:]
            front = [start]
        row = front.pop()
        differ = np.bitwise_count(bits[left] ^ bits[row]).sum(axis=1, dtype=np.int64)
        near = differ * (100 + percent) <= (sizes[left] + sizes[row]) * (100 - percent)
        near &= np.minimum(sizes[left], sizes[row]) * 100 >= np.maximum(sizes[left], sizes[row]) * percent
        if near.any():
            yield start, left[near]
            front.extend(left[near])
            left = left[~near]


def _connect(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            ends, (ids, sizes, sketches) = members.offsets.to_numpy(), members.values.flatten()
            sizes, sketches = sizes.to_numpy(), sketches.to_pylist()
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for low, high in zip(ends[:-1], ends[1:]):
                for start, reached in may_link(sizes[low:high], sketches[low:high], percent):
                    a.append(np.full(len(reached), low + start))
                    b.append(low + reached)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.concatenate(x))) for x in (a, b)], ["a", "b"])
    return run


def shared_counts(rows: list[np.ndarray]) -> np.ndarray:
    """How many n-grams every two of the sorted rows share."""
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    _, column, n = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    number = np.cumsum(n > 1) - 1  # columns of a single row add nothing
    owner, column = owner[n[column] > 1], number[column[n[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((len(rows), len(rows)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        part = np.zeros((len(rows), COLUMNS), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        counts += part @ part.T
    return counts.astype(np.float64)  # 32 bits hold a count, but not all its multiples


def _multiply(words: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        sets = [shingle_set(t.encode("utf-8", "surrogatepass"), words) for t in rows["text"]]
        size = np.array([len(s) for s in sets], np.float64)
        own, across = rows["own"].to_numpy(), rows["low"][0] != rows["high"][0]
        linked = shared_counts(sets) * (100.0 + percent) >= percent * (size[:, None] + size[None, :])
        np.fill_diagonal(linked, False)
        if across:
            linked &= own[:, None] != own[None, :]
        root, ids = roots(linked), rows["id"].to_numpy()
        return pd.DataFrame({"a": ids[root], "b": ids})[root != np.arange(len(ids))]
    return run


def ngram_join(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents linked by the n-grams they share.

    Two documents link when their sets of ``words``-word n-grams have a Jaccard similarity of
    at least ``percent`` / 100.  ``component_id`` is the smallest id that links reach, the
    document's own included.  Every link counts; none is estimated.  Words are separated by
    blanks, with A-Z lower-cased.  A text of fewer words is one n-gram; a null text or one
    without words has none and links with nothing.  Ids must not be null; rows with the same
    id are one document to links.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(_commonness(texts, words))
    rows = cut(texts.mapInArrow(tidy(_rows(words, percent, common)),
                                f"doc_id {kind}, n_shingles long, digest binary, signs array<long>, sketch binary"))

    classes = cut(rows.filter("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("doc_id")))
    winners = ["digest", "n_shingles", "doc_id"]
    places = (rows.select(*winners, "signs").join(classes, winners, "left_semi")
              .select(F.col("doc_id").alias("id"), F.explode("signs").alias("sign")))
    shared = places.groupBy("sign").agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a < b").select("sign")
    places = cut(places.join(shared, "sign").distinct())
    # Columns in which the same rows meet are as good as one of them.
    shared = (places.groupBy("sign").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count("*").alias("n"),
                                         F.bit_xor(F.xxhash64("id")).alias("ids"))
              .groupBy("a", "b", "n", "ids").agg(F.min("sign").alias("sign"))
              .select("sign", F.ceil(F.col("n") / BLOCK_SKETCHES).alias("blocks")))
    sketches = rows.select(*winners, "sketch").join(classes, winners, "left_semi").dropDuplicates(winners)
    sketches = sketches.select(F.col("doc_id").alias("id"), "n_shingles", "sketch")
    meeting = places.join(shared, "sign").join(sketches, "id")
    meeting = (block_pairs(meeting, F.col("blocks"), "id").groupBy("sign", "low", "high")
               .agg(F.collect_list(F.struct("id", "n_shingles", "sketch")).alias("members")))
    groups = connected_components(meeting.select("members").mapInArrow(_connect(percent), f"a {kind}, b {kind}"))

    classes = classes.withColumnRenamed("doc_id", "id")
    groups = cut(groups.join(classes.select("id", "n_shingles"), "id"))
    blocks = groups.groupBy("component_id").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCS)).alias("blocks"))
    members = block_pairs(groups.join(blocks, "component_id"), F.col("blocks"), "id")
    members = members.join(texts, F.col("id") == F.col("doc_id"))
    links = (members.select("component_id", "low", "high", "own", "id", "text")
             .groupBy("component_id", "low", "high").applyInPandas(_multiply(words, percent), f"a {kind}, b {kind}"))
    found = connected_components(links)

    classes = classes.join(found, "id", "left").select(
        "digest", F.col("n_shingles").alias("n"), F.coalesce("component_id", "id").alias("component_id"))
    return (rows.join(classes, (rows["digest"] == classes["digest"]) & (rows["n_shingles"] == classes["n"]), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
