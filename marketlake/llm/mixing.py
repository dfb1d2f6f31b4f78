"""Mixing sources to target weights by balanced sampling.

Every document of a source should be taken equally often.  The whole part of that number
is taken as it is; the fraction is an inclusion probability, which the cube method turns
into 0 or 1: probabilities move along the directions that change neither the expected
number of documents nor the expected number of words, until only a few per block are left.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.staging import cut
from marketlake.session import ship_package

WORDS = r"[^\x20\x09-\x0D]+"
BLOCK = 20_000  # documents whose probabilities move together in one task
RESERVE = 64  # of these, left for the last step over the whole source
NEARLY = 1e-9


def settle(sizes: Sequence[float], chances: list[float], random: Random) -> list[float]:
    """Move probabilities to 0 or 1 with their sum and their sum weighted by size fixed.

    At most two stay between 0 and 1.  Documents are taken in the given order, so the last
    ones are left over; give the smallest last.
    """
    active: list[int] = []
    for i in range(len(chances)):
        if NEARLY < chances[i] < 1 - NEARLY:
            active.append(i)
        if len(active) < 3:
            continue
        a, b, c = (sizes[k] for k in active)
        move = (c - b, a - c, b - a)  # orthogonal to (1, 1, 1) and to the sizes
        if not any(move):
            move = (1.0, -1.0, 0.0)
        room = [(1 - chances[k]) / abs(m) if m > 0 else chances[k] / abs(m) for k, m in zip(active, move) if m]
        back = [chances[k] / abs(m) if m > 0 else (1 - chances[k]) / abs(m) for k, m in zip(active, move) if m]
        up, down = min(room), min(back)
        step = up if random.random() * (up + down) < down else -down
        for k, m in zip(active, move):
            chances[k] = min(1.0, max(0.0, chances[k] + step * m))
        active = [k for k in active if NEARLY < chances[k] < 1 - NEARLY]
    return chances


def land(sizes: Sequence[float], chances: list[float]) -> list[float]:
    """Settle every probability with the total size as near as can be to its expectation.

    What :func:`settle` leaves is rounded; then single documents change sides as long as
    that brings the total closer.
    """
    size, wanted = np.asarray(sizes, float), float(np.dot(sizes, chances))
    taken = np.round(settle(sizes, chances, Random(0)))
    while len(size):
        gap = taken @ size - wanted
        after = np.abs(gap + np.where(taken == 1, -size, size))
        best = int(after.argmin())
        if after[best] >= abs(gap):
            break
        taken[best] = 1 - taken[best]
    return taken.tolist()


def _in_blocks(final: bool):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        sizes, chances = rows["size"].astype(float).tolist(), rows["chance"].tolist()
        if final:
            return rows.assign(chance=land(sizes, chances))
        # Some documents of every size are held back, so that the last step can make up for what is left.
        held = range(0, len(rows), max(1, len(rows) // RESERVE))
        free = sorted(set(range(len(rows))) - set(held))
        settled = settle([sizes[i] for i in free], [chances[i] for i in free], Random(zlib.crc32(repr(key).encode())))
        for i, chance in zip(free, settled):
            chances[i] = chance
        return rows.assign(chance=chances)
    return run


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0, weights: Sequence[int] = (3, 1, 2)) -> DataFrame:
    """Add ``target`` words to ``source, source_size``.

    Sources in the order of their names (null last) get ``weights`` in turn and split
    ``share`` times all words accordingly.  A target stops at ``most`` times its source;
    the excess goes to the others by weight until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights))
    full = sources.withColumn("weight", weight).withColumn("top", F.col("source_size") * most)
    # Sources reach their top in the order of top by weight: find how many do, and what a unit of weight gets then.
    by_need = Window.orderBy(F.col("top") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("top").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    full = full.withColumn("unit", left / open_weight)
    under = F.when(F.col("unit") * F.col("weight") <= F.col("top"), F.struct(F.col("top") / F.col("weight"), "unit"))
    level = F.min(under).over(every)["unit"]
    return full.withColumn("level", level).select(
        "source", "source_size", "n_docs",
        F.when(F.col("level").isNull(), F.col("top")).otherwise(F.least("top", F.col("level") * F.col("weight"))).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                share: float = 1.5, most: float = 2.0, weights: Sequence[int] = (3, 1, 2)) -> DataFrame:
    """How often to take every document so that sources reach their targets.

    Returns ``doc_id, size, source_size, target, copies, taken``: words of the document
    and of its source, the source's target (see :func:`source_targets`), how often the
    document is taken, and the words this gives.  Documents are taken whole; a source's
    words miss its target by a few words if it has many documents.  The same rows give the
    same result in any order.  Null and empty texts have no words; a null source is a source; rows with
    equal ids are counted one by one; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = cut(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                           F.coalesce(F.regexp_count(text_col, F.lit(WORDS)), F.lit(0)).cast("long").alias("size")))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = cut(source_targets(sources, share, most, weights)).withColumnRenamed("source", "name")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.ceil(F.col("n_docs") / BLOCK)
    rows = (rows.join(targets, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "source", "size", "source_size", "target", F.floor(times).cast("double").alias("whole"),
                    (times - F.floor(times)).alias("chance"), F.pmod(F.xxhash64("doc_id"), blocks).alias("block")))
    # First within blocks, so that a large source is the work of many tasks; each leaves a few documents.
    first = cut(rows.groupBy("source", "block").applyInPandas(_in_blocks(final=False), rows.schema))
    settled = (F.col("chance") <= NEARLY) | (F.col("chance") >= 1 - NEARLY)
    last = first.filter(~settled).groupBy("source").applyInPandas(_in_blocks(final=True), rows.schema)
    return first.filter(settled).unionByName(last).select(
        "doc_id", "size", "source_size", "target",
        (F.col("whole") + F.round("chance")).cast("int").alias("copies"),
        ((F.col("whole") + F.round("chance")) * F.col("size")).cast("long").alias("taken"))
