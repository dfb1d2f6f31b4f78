"""Removing passages that a corpus repeats, at the level of lines.

Every three consecutive lines are one window.  A window that occurs more than once in the
corpus stays where it comes first; at its later places the lines it covers go.  Windows
overlap, so a long repeated passage is covered from end to end.

Passages are often set as one long line, so lines also end after sentences and, within long
sentences, at words that their neighbours decide.  A passage is therefore divided in the
same way wherever it stands, except for a few words at its ends.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from marketlake.llm.shingles import mix
from marketlake.llm.staging import cut
from marketlake.session import ship_package

WINDOW = 3
REACH = 3  # within a sentence, a line ends after a word whose hash is the lowest among so many on either side

# Scripts that set no blanks between words: there, each character counts as a word, with the marks on it.
_UNSPACED = [(0x0E00, 0x10A0), (0x1780, 0x1800), (0x2E80, 0xA4D0), (0xF900, 0xFB00), (0x20000, 0x32000)]
_ALONE = np.zeros(0x110000, bool)
for _low, _high in _UNSPACED:
    _ALONE[_low:_high] = [unicodedata.category(chr(c))[0] != "M" for c in range(_low, _high)]
_BLANK = np.zeros(0x110000, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def split_lines(text: str) -> list[str]:
    """The lines of a text, which joined give the text again."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    blank = _BLANK[codes]
    inside = ~blank
    first = inside.copy()
    first[1:] &= blank[:-1] | _ALONE[codes[1:]]
    starts = np.flatnonzero(first)
    if len(starts) < 2:
        return [text]
    # A word ends where blanks or the next word begin.
    last = inside.copy()
    last[:-1] &= blank[1:] | first[1:]
    word_ends = np.flatnonzero(last) + 1
    ends = word_ends[:-1]

    breaks = np.concatenate(([-1], np.flatnonzero(codes == 10)))
    newline = breaks[np.searchsorted(breaks, starts[1:]) - 1]
    broken = newline >= ends
    final = codes[word_ends - 1].astype(np.int64)
    stop = ((final == 0x2E) | (final == 0x21) | (final == 0x3F))[:-1] & (codes[ends] == 0x20)
    over = broken | stop

    if len(starts) > 2 * REACH:
        # Length, first, middle and last character tell words apart well enough here.
        size = word_ends - starts
        hashes = mix(((size << 42) ^ (final << 32) ^ (codes[starts].astype(np.int64) << 21) ^ codes[starts + size // 2]).view(np.uint64))
        sentence = np.concatenate(([0], np.cumsum(over)))
        n = len(starts) - 2 * REACH
        lowest = sentence[:n] == sentence[2 * REACH:]
        for k in range(2 * REACH + 1):
            lowest &= hashes[REACH: REACH + n] <= hashes[k: k + n]
        over[REACH: REACH + n] |= lowest
    at = [0, *np.where(broken, newline + 1, ends)[over].tolist(), len(text)]
    return [text[a:b] for a, b in zip(at, at[1:])]


@F.pandas_udf(ArrayType(StringType()))
def _lines(texts: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else split_lines(t) for t in texts], dtype=object)


def _windows(hashes: Column) -> Column:
    """A fingerprint for every window.  A text of fewer lines than a window is one window."""
    def one(h: Column, i: Column) -> Column:
        return F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))
    return F.slice(F.transform(hashes, one), F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(1)))


def _places(rows: DataFrame) -> DataFrame:
    """``row, places, again``: windows with the first line where the text has each, and the lines where it repeats one."""
    ordered = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("line"))))
    # Each window beside the one before it in order; the last of the second array has no partner.
    before = F.concat(F.array(F.lit(None).cast("struct<window:bigint,line:int>")), ordered)
    compared = F.zip_with(ordered, before, lambda w, b: F.struct(w.window.alias("window"), w.line.alias("line"), w.window.eqNullSafe(b.window).alias("again")))
    return rows.select("row", compared.alias("compared")).select(
        "row", F.filter("compared", lambda w: ~w.again & w.line.isNotNull()).alias("places"),
        F.transform(F.filter("compared", lambda w: w.again & w.line.isNotNull()), lambda w: w.line).alias("again"))


def without(text: str, starts: Sequence[int], min_chars: int) -> tuple[str, int]:
    """The text without the passages that the windows at ``starts`` (sorted) cover, and the number of these windows.

    Windows that overlap or touch are one passage; it stays if it has fewer than ``min_chars`` characters.
    """
    lines, passages = split_lines(text), []  # first line, line behind the last, windows
    for start in starts:
        if passages and start <= passages[-1][1]:
            passages[-1][1:] = start + WINDOW, passages[-1][2] + 1
        else:
            passages.append([start, start + WINDOW, 1])
    kept, at, found = [], 0, 0
    for start, end, windows in passages:
        if sum(map(len, lines[start:end])) >= min_chars:
            kept.append("".join(lines[at:start]).strip(" \n"))
            at, found = end, found + windows
    if not found:
        return text, 0
    kept.append("".join(lines[at:]).strip(" \n"))
    return "\n".join(part for part in kept if part), found


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, bool]:
    """``id, digest, starts``: the first line of every window that occurs earlier in the corpus.

    Earlier means a smaller id (null is the smallest), the same id and a smaller ``digest``
    of the text, or the same text and an earlier line.  If every text has an id of its own,
    which is returned too, ids alone tell texts apart and ``digest`` is left out.
    """
    hashed = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), _lines(F.col(text_col)).alias("lines"))
              .select("id", "digest", F.transform("lines", lambda s: F.xxhash64(F.trim(F.btrim(s, F.lit("\n"))))).alias("hashes")))
    windows = cut(hashed.select("id", "digest", _windows(F.col("hashes")).alias("windows")))
    unique = windows.groupBy("id").count().filter("id is null or count > 1").isEmpty()
    if unique:
        rows = windows.withColumn("row", F.col("id"))
    else:
        # One number for each text keeps what moves with every window short.
        numbers = cut(windows.select("id", "digest").distinct().orderBy("id", "digest").withColumn("row", F.monotonically_increasing_id()))
        same = F.col("w.id").eqNullSafe(F.col("n.id")) & (F.col("w.digest") == F.col("n.digest"))
        rows = windows.alias("w").join(numbers.alias("n"), same).select("n.row", "w.windows")
    rows = _places(rows)
    # Outer generators keep the optimizer from sorting all windows once more in a filter of its own.
    places = rows.select("row", F.inline_outer("places")).where("line is not null").select("row", "window", "line")
    first = places.groupBy("window").agg(F.min("row").alias("first"), F.count("*").alias("n")).filter("n > 1").select("window", "first")
    # Within a text, repeats are known without comparing it to others.
    lines = (places.join(first, "window").filter("row != first").select("row", "line")
             .unionAll(rows.select("row", F.explode_outer("again").alias("line")).where("line is not null")))
    starts = lines.groupBy("row").agg(F.array_sort(F.collect_set("line")).alias("starts"))
    if unique:
        return starts.withColumnRenamed("row", "id"), True
    return starts.join(numbers, "row").select("id", "digest", "starts"), False


def line_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 30) -> DataFrame:
    """``docs`` with repeated passages removed from ``text_col`` and the number of windows found in ``n_repeated``.

    Lines are compared without the blanks around them.  Passages of fewer than ``min_chars``
    characters stay; windows that overlap or touch are one passage.  A line of which the
    corpus has no earlier copy is never removed.  A text that repeats others entirely becomes empty.
    Where lines were cut out, what remains is joined by a line break; other texts are
    unchanged.  Null and empty texts stay as they are; rows with the same id and text are
    taken as one document, others never; all other columns are kept, but for one named
    ``n_repeated``, which is replaced.
    """
    ship_package(docs.sparkSession)
    starts, unique = repeated_windows(docs, id_col, text_col)
    starts = starts.select([F.col(c).alias(f"__{c}") for c in starts.columns])
    same = docs[id_col] == F.col("__id") if unique else (
        docs[id_col].eqNullSafe(F.col("__id")) & (F.xxhash64(docs[text_col]) == F.col("__digest")))

    @F.pandas_udf("text string, n int")
    def cut_out(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if at is None else without(t, at, min_chars) for t, at in zip(texts, starts)],
                            columns=["text", "n"])

    repeating = F.when(F.col("__starts").isNotNull(), docs[text_col])
    joined = docs.join(starts, same, "left").withColumn("__cut", cut_out(repeating, F.col("__starts")))
    text = F.coalesce("__cut.text", docs[text_col])
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns if c != "n_repeated"],
                         F.col("__cut.n").alias("n_repeated"))
