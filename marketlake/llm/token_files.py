"""Token ids of a corpus in binary files that trainers map into memory.

A file is a row of records, one per document, in ascending order of ids.  A record consists of
64-bit little-endian words: a header of five (1 if the document has an id, the id, the numbers
of token ids, packed words and escapes), then for each group of token ids the places of its
first word and first escape (32 bits each), then the packed words, then the escapes (32 bits
each, filled up to a word), then ``MARK``.  Spark's own writer and reader move the files, so
they can lie wherever Spark reads and writes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.simple8b import GROUP, group_starts, pack, unpack
from marketlake.llm.staging import cut
from marketlake.session import ship_package

MARK = "TOKENIDS"  # eight characters, so that words stay aligned
HEADER = 5
BYTES = 4_000_000  # of text encoded at a time
IDS = 2_000_000  # token ids unpacked at a time
WORDS = 1_000_000  # words whose ids a worker remembers


class WordEncoder:
    """Encodes texts word by word, each different word once, for models that never look across blanks."""

    def __init__(self, model: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(model)
        sample = self.tokenizer.encode(" a\n b ", add_special_tokens=False).ids
        if sample != [i for w in "ab" for i in self.tokenizer.encode(w, add_special_tokens=False).ids]:
            raise ValueError("only tokenizers that drop blanks are supported")
        # Where letters of either case and the stops behind them are told apart anyway, fewer words differ.
        self.plain = self._ids("The End, OF it.") == self._ids("the end , of it .")
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one behind the other, and how many each has."""
        if self.plain and not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens keep their case
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-zÀ-ÖØ-öø-ɏ])([.,;:!?])", r"\1 \2")
        lines = pc.ascii_split_whitespace(texts)
        words = lines.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > WORDS:
            self.known = {w: self.known[w] for w in distinct if w in self.known}
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, np.uint32).tobytes()
        ids = [self.known[w] for w in distinct]
        count = np.array([len(i) // 4 for i in ids], np.int64)
        flat, place = np.frombuffer(b"".join(ids), np.uint32), words.indices.to_numpy()
        begin, size = (np.cumsum(count) - count)[place], count[place]
        behind = np.concatenate(([0], np.cumsum(size)))
        ends = np.concatenate(([0], np.cumsum(pc.list_value_length(lines).to_numpy(zero_copy_only=False))))
        return flat[np.arange(behind[-1]) + np.repeat(begin - behind[:-1], size)], np.diff(behind[ends])


@lru_cache(maxsize=1)
def encoder(model: str) -> WordEncoder:
    """One per worker: it is used again for later tasks, which then know the words already."""
    return WordEncoder(model)


def records(doc_ids: list[int | None], ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """One record per document, of which ``ids`` has ``sizes`` each."""
    start, end = group_starts(sizes)
    words, count, escapes, escaped = pack(ids, start, end)
    word, escape = np.concatenate(([0], np.cumsum(count))), np.concatenate(([0], np.cumsum(escaped)))
    groups = np.concatenate(([0], np.cumsum(-(-sizes // GROUP)))).tolist()
    found = []
    for doc_id, n, a, b in zip(doc_ids, sizes.tolist(), groups, groups[1:]):
        header = np.array([doc_id is not None, doc_id or 0, n, word[b] - word[a], escape[b] - escape[a]], "<i8")
        places = np.stack((word[a:b] - word[a], escape[a:b] - escape[a]), 1).astype("<u4")
        tail = escapes[escape[a]:escape[b]].astype("<u4").tobytes()
        found.append(b"".join((header.tobytes(), places.tobytes(), words[word[a]:word[b]].astype("<u8").tobytes(),
                               tail, b"\0" * (len(tail) % 8))))
    return found


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1,
                      model_path: str | None = None, docs_per_file: int = 50_000) -> None:
    """Write the token ids of every text, each followed by ``end_id``, to new files in the folder ``path``.

    Documents are ordered by ``id_col``, an integer; those without one come first, and those
    with the same id are ordered by a hash of their text.  A null or empty text has ``end_id``
    alone.  All other columns are ignored.  Numbers in file names give the files' order.
    ``model_path`` names a file of the tokenizers library, by default the lower-case word
    model in the folder that ``TOKENIZER_DIR`` names; only the session's driver reads it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(model.value)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            behind = np.cumsum(pc.binary_length(texts).to_numpy())
            cuts = np.unique(np.concatenate((np.searchsorted(behind, np.arange(BYTES, behind[-1:].sum(), BYTES)), [len(texts)]))).tolist()
            for a, b in zip([0, *cuts], cuts):
                ids, sizes = known.encode(texts.slice(a, b - a))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                found = records(batch.column("id").slice(a, b - a).to_pylist(), ids, sizes + 1)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    packed = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(convert, "record binary")
    (packed.select(F.col("record").cast("string")).write
     .option("lineSep", MARK).option("maxRecordsPerFile", docs_per_file).text(path))


def read_records(content: bytes) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, token ids and how many each document has, from the bytes of a file, some documents at a time."""
    data = np.frombuffer(content, "<u8")
    at, held, waiting = 0, [], 0
    while at < len(data):
        has_id, doc_id, n, n_words, n_escapes = data[at: at + HEADER].view(np.int64).tolist()
        first = at + HEADER - (-n // GROUP)
        places = data[at + HEADER: first].view("<u4")[::2].astype(np.int64)
        end = first + n_words
        held.append((doc_id if has_id else None, n, np.diff(places, append=n_words), data[first:end],
                     data[end: end - (-n_escapes // 2)].view("<u4")[:n_escapes]))
        waiting += n
        at = end - (-n_escapes // 2) + 1
        if at >= len(data) or waiting >= IDS:
            doc_ids, sizes, counts, words, escapes = zip(*held)
            start, stop = group_starts(np.array(sizes))
            yield list(doc_ids), unpack(np.concatenate(words), np.concatenate(counts), stop - start, np.concatenate(escapes)), np.array(sizes)
            held, waiting = [], 0


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files of ``write_token_files``: ``doc_id, ids, file, place``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers; ``file`` is the
    name of the document's file and ``place`` the number of token ids before it in there.
    """
    ship_package(spark)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                before = 0
                for doc_ids, ids, sizes in read_records(content.as_buffer()):
                    ends = np.concatenate(([0], np.cumsum(sizes)))
                    data = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, pa.int64()), data, pa.array([name] * len(sizes)), pa.array(before + ends[:-1])],
                        ["doc_id", "ids", "file", "place"])
                    before += int(ends[-1])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(convert, "doc_id long, ids binary, file string, place long")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's token ids stand in the whole corpus: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it.  The files are read once.
    """
    found = cut(read_token_files(spark, path).select(
        "doc_id", "file", "place", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))

    def number(pattern: str) -> F.Column:
        return F.regexp_extract("file", pattern, 1).cast("long")
    # One row per file, so one task can add them up.
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("held"))
    order = Window.orderBy(number(r"part-(\d+)"), number(r"-c(\d+)[^/]*$"))
    before = files.select("file", (F.sum("held").over(order) - F.col("held")).alias("before"))
    return found.join(F.broadcast(before), "file").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
