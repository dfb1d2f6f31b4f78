"""Rearranging texts so that a model learns to fill in their middle.

Texts are stored as independent zstandard frames with the number of characters up to the end
of each.  Cutting a text opens only the frames in which it is cut; all others move to their
new place as they are.  The frames of a text joined are one zstandard stream.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketlake.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FRAME = 1 << 16  # characters of a frame
FRAME_COLUMNS = [T.StructField("frames", T.ArrayType(T.BinaryType())), T.StructField("ends", T.ArrayType(T.LongType()))]


class Frames:
    """A text in compressed frames; ``ends`` counts its characters up to the end of each."""

    packer, unpacker = None, None  # made on first use, since they cannot be sent to tasks

    def __init__(self, frames: Sequence[bytes] = (), ends: Sequence[int] = ()) -> None:
        Frames.packer = Frames.packer or zstandard.ZstdCompressor(level=1)
        Frames.unpacker = Frames.unpacker or zstandard.ZstdDecompressor()
        self.frames, self.ends = list(frames), list(ends)
        self.open: list[str] = []  # text behind the last frame
        self.waiting = 0
        self.last = (-1, "")

    @staticmethod
    def of(text: str) -> Frames:
        found = Frames()
        for a in range(0, len(text), FRAME):
            found.add(text[a:a + FRAME])
        return found.close()

    def add(self, text: str) -> None:
        self.open.append(text)
        self.waiting += len(text)
        if self.waiting >= FRAME:
            self.close()

    def close(self) -> Frames:
        if self.waiting:
            self._append(self.packer.compress("".join(self.open).encode()), self.waiting)
        self.open, self.waiting = [], 0
        return self

    def _append(self, frame: bytes, size: int) -> None:
        self.frames.append(frame)
        self.ends.append((self.ends[-1] if self.ends else 0) + size)

    def text(self, k: int) -> str:
        """The text of one frame; the last one opened is kept."""
        if self.last[0] != k:
            self.last = k, self.unpacker.decompress(self.frames[k]).decode()
        return self.last[1]

    def parts(self, start: int, stop: int) -> Iterator[tuple[int, int, int]]:
        """The frames that hold characters ``start`` to ``stop``, and which of each frame's characters these are."""
        k = int(np.searchsorted(self.ends, start, "right"))
        while start < stop:
            begin, end = self.ends[k - 1] if k else 0, self.ends[k]
            yield k, start - begin, min(stop, end) - begin
            start, k = end, k + 1

    def take(self, other: Frames, start: int, stop: int) -> None:
        """Append a part of another text; frames that it holds entirely are not opened."""
        for k, a, b in other.parts(start, stop):
            size = other.ends[k] - (other.ends[k - 1] if k else 0)
            if b - a == size >= FRAME:
                self.close()
                self._append(other.frames[k], size)
            else:
                self.add(other.text(k)[a:b])

    def read(self, start: int, stop: int) -> Iterator[str]:
        return (self.text(k)[a:b] for k, a, b in self.parts(start, stop))

    def find(self, mark: str) -> int:
        """Place of the first ``mark``, also where it lies across frames."""
        before, begin = "", 0
        for k, end in enumerate(self.ends):
            text = before + self.text(k)
            if (at := text.find(mark)) >= 0:
                return begin - len(before) + at
            before, begin = text[-len(mark) + 1:], end
        return -1


def arrange(text: str, doc_id: int | None, rate: int, suffix_first: int, seed: int) -> tuple[str, int | None, int | None, Frames]:
    """Form, characters of prefix and middle, and the frames of the rearranged text."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k: k + 8], 16) for k in range(0, 32, 8))
    stored = Frames.of(text)
    if not text or h3 % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", None, None, stored
    n = len(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    order = [(PREFIX, 0, a), (SUFFIX, b, n), (MIDDLE, a, b)]
    form = "spm" if h4 % 100 < suffix_first else "psm"
    if form == "spm":
        order[:2] = order[1::-1]
    made = Frames()
    for mark, start, stop in order:
        made.add(mark)
        made.take(stored, start, stop)
    return form, a, b - a, made.close()


def restore(made: Frames, form: str) -> Iterator[str]:
    """The original text, in parts, from the rearranged one."""
    end = made.ends[-1] if made.ends else 0
    if form == "plain":
        return made.read(0, end)
    prefix, suffix, middle = (made.find(mark) for mark in (PREFIX, SUFFIX, MIDDLE))
    first_end, second_end = (suffix, middle) if form == "psm" else (middle, prefix)
    ranges = [(prefix + len(PREFIX), first_end), (middle + len(MIDDLE), end), (suffix + len(SUFFIX), second_end)]
    return (part for start, stop in ranges for part in made.read(start, stop))


def _mapped(df: DataFrame, added: list[T.StructField], convert, drop: Sequence[str] = ()) -> DataFrame:
    """``df`` without ``drop`` and with columns ``added``, in place of those of the same names."""
    ship_package(df.sparkSession)
    replaced = {f.name for f in added} | set(drop)
    kept = [c for c in df.columns if c not in replaced]
    schema = T.StructType([df.schema[c] for c in kept] + added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # few rows at a time, since texts can be long
                part = batch.slice(start, 500)
                new = zip(*convert(part))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), *(pa.array(v, _arrow(f.dataType)) for v, f in zip(new, added))], schema.names)
    return df.mapInArrow(run, schema)


def _arrow(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow(kind.elementType))
    return {T.BinaryType(): pa.binary(), T.LongType(): pa.int64(), T.StringType(): pa.string()}[kind]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: int = 90, suffix_first: int = 20,
                   seed: int = 1) -> DataFrame:
    """Cut ``rate`` in 100 texts into prefix, middle and suffix, and put the middle last.

    ``suffix_first`` in 100 of these start with the suffix (``form`` spm), the others with the
    prefix (psm).  The id and ``seed`` alone decide, so reruns agree and rows with the same id
    are treated alike; a null id counts as an empty one.  Empty and null texts, and those that
    contain a mark, stay as they are (plain).

    In place of ``text_col`` come ``n`` (its characters), ``form``, ``prefix_chars``,
    ``middle_chars`` (null if plain), ``frames`` and ``ends``.  The frames joined are a
    zstandard stream of the new text; ``ends`` counts its characters up to the end of each
    frame.  All other columns are kept, except that columns of these names are replaced.
    """
    def convert(batch: pa.RecordBatch):
        for doc_id, text in zip(batch.column(id_col).to_pylist(), batch.column(text_col)):
            text = text.as_py() or ""
            form, prefix, middle, made = arrange(text, doc_id, rate, suffix_first, seed)
            yield len(text), form, prefix, middle, made.frames, made.ends
    added = [T.StructField("n", T.LongType()), T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
             T.StructField("middle_chars", T.LongType()), *FRAME_COLUMNS]
    return _mapped(docs, added, convert, [text_col])


def frame_digests(made: DataFrame) -> DataFrame:
    """Replace ``frames`` and ``ends`` by SHA-256 digests of the new text and of the original rebuilt from it.

    Frames are opened one after the other, so a long text is never whole in memory.
    """
    def digest(parts: Iterator[str]) -> str:
        found = sha256()
        for part in parts:
            found.update(part.encode())
        return found.hexdigest()

    def convert(batch: pa.RecordBatch):
        for form, frames, ends in zip(*(batch.column(c).to_pylist() for c in ("form", "frames", "ends"))):
            text = Frames(frames, ends)
            yield digest(text.read(0, ends[-1] if ends else 0)), digest(restore(text, form))
    return _mapped(made, [T.StructField("output_sha256", T.StringType()), T.StructField("restored_sha256", T.StringType())],
                   convert, ["frames", "ends"])
