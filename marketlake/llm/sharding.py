"""Splitting a corpus into shards of near-equal bytes that keep copies together.

Equal texts must not be torn apart, so the unit of work is a bin: all texts whose hash
falls into one of ``BINS`` ranges.  However large the corpus, the bins' sizes fit one
row, on which the smallest feasible shard capacity is found by binary search: a greedy
walk over the bins in order checks whether a capacity is enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.staging import cut

BINS = 16384
CELLS = 1024


def _needed(bins: Column, capacity: Column) -> Column:
    """How many shards of ``capacity`` the bins fill, each bin put whole behind the last."""
    start = F.struct(F.lit(1).alias("shards"), F.lit(0).cast("long").alias("load"))
    return F.aggregate(bins, start, lambda s, b: F.when(
        s.load + b.size <= capacity,
        F.struct(s.shards.alias("shards"), (s.load + b.size).alias("load")),
    ).otherwise(F.struct((s.shards + 1).alias("shards"), b.size.alias("load"))), lambda s: s.shards)


def smallest_capacity(bins: Column, shards: Column) -> Column:
    """The least capacity at which ``shards`` shards take all bins in order."""
    total = F.aggregate(bins, F.lit(0).cast("long"), lambda s, b: s + b.size)
    largest = F.coalesce(F.array_max(F.transform(bins, lambda b: b.size)), F.lit(0).cast("long"))
    low = F.greatest(F.ceil(total / shards), largest)
    start = F.struct(low.alias("low"), (low + largest).alias("high"))

    def halve(r: Column, _: Column) -> Column:
        middle = F.shiftright(r.low + r.high, 1)
        return F.when(r.low == r.high, r).otherwise(
            F.when(_needed(bins, middle) <= shards, F.struct(r.low.alias("low"), middle.alias("high")))
            .otherwise(F.struct((middle + 1).alias("low"), r.high.alias("high"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), start, halve, lambda r: r.high)


def _earliest_cuts(bins: Column, total: Column, capacity: Column) -> Column:
    """Bytes before the last cut, the last but one and so on, if shards fill up from the end."""
    start = F.struct(total.alias("left"), F.lit(0).cast("long").alias("load"),
                     F.array().cast("array<bigint>").alias("cuts"))
    return F.aggregate(F.reverse(bins), start, lambda s, b: F.when(
        s.load + b.size <= capacity,
        F.struct((s.left - b.size).alias("left"), (s.load + b.size).alias("load"), s.cuts.alias("cuts")),
    ).otherwise(F.struct((s.left - b.size).alias("left"), b.size.alias("load"),
                         F.concat(s.cuts, F.array(s.left)).alias("cuts"))), lambda s: s.cuts)


def _even_cuts(bins: Column, total: Column, capacity: Column, shards: Column) -> Column:
    """The first bin of every shard but the first.

    A shard ends near its fair share of what is left, never over the capacity and never
    so early that the bins behind it need more shards than remain.
    """
    back = _earliest_cuts(bins, total, capacity)
    start = F.struct(F.lit(0).alias("shard"), F.lit(0).cast("long").alias("load"), F.lit(0).cast("long").alias("done"),
                     F.array().cast("array<int>").alias("firsts"), back.alias("back"))

    def walk(s: Column, b: Column) -> Column:
        after = shards - s.shard - 1
        earliest = F.coalesce(F.get(s.back, after - 1), F.lit(0))
        fair = (total - s.done + s.load) / (after + 1)
        full = (after > 0) & (s.load > 0) & (
            (s.load + b.size > capacity) | ((s.done >= earliest) & (s.load + b.size / 2 > fair)))
        return F.struct(
            (s.shard + full.cast("int")).alias("shard"), (F.when(full, 0).otherwise(s.load) + b.size).alias("load"),
            (s.done + b.size).alias("done"),
            F.when(full, F.concat(s.firsts, F.array(b.bin))).otherwise(s.firsts).alias("firsts"), s.back.alias("back"))

    return F.aggregate(bins, start, walk, lambda s: s.firsts)


def _shard_of_bin(rows: DataFrame, shards: int) -> DataFrame:
    """``bin, shard`` for every bin that has rows.

    A bin over the fair share of what is left (one text copied very often) gets a shard
    of its own; the others are cut in order at the smallest capacity.
    """
    sizes = rows.groupBy("bin").agg(F.sum("size").alias("size"))
    line = sizes.agg(F.sort_array(F.collect_list(F.struct("size", "bin")), asc=False).alias("bins"),
                     F.coalesce(F.sum("size"), F.lit(0)).alias("total"))

    def peel(s: Column, b: Column) -> Column:
        over = s.more & (b.size * (F.lit(shards) - s.alone) > s.left)
        return F.struct((s.alone + over.cast("int")).alias("alone"),
                        (s.left - F.when(over, b.size).otherwise(0)).alias("left"), over.alias("more"))

    start = F.struct(F.lit(0).alias("alone"), F.col("total").alias("left"), F.lit(True).alias("more"))
    line = (line.withColumn("peeled", F.aggregate(F.slice("bins", 1, shards - 1), start, peel))
            .select("bins", "peeled.alone", F.col("peeled.left").alias("total"))
            .withColumn("rest", F.array_sort(F.transform(
                F.slice("bins", F.col("alone") + 1, F.lit(BINS)),
                lambda b: F.struct(b.bin.alias("bin"), b.size.alias("size")))))
            .withColumn("shards", F.lit(shards) - F.col("alone"))
            .withColumn("capacity", smallest_capacity(F.col("rest"), F.col("shards")))
            .withColumn("firsts", _even_cuts(F.col("rest"), F.col("total"), F.col("capacity"), F.col("shards"))))
    own = line.select(F.posexplode(F.slice("bins", F.lit(1), F.col("alone"))).alias("shard", "b")).select("b.bin", "shard")
    others = line.select("alone", "firsts", F.explode("rest").alias("b")).select(
        "b.bin", (F.col("alone") + F.size(F.filter("firsts", lambda f: f <= F.col("b.bin")))).alias("shard"))
    return own.unionByName(others)


def shard_by_bytes(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every row a shard and a place in it.

    A row weighs the bytes of its text and one more; a null text has no bytes.  Equal
    texts share a shard (null and empty texts count as equal).  Slots count from 0
    without gaps in each shard.  More shards than distinct texts leave some empty, and
    an empty table gives an empty result.  Other columns are ignored.

    Returns ``doc_id, size, text_crc32, shard, slot``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut(docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(BINS)).cast("int").alias("bin")))
    placed = (rows.join(F.broadcast(_shard_of_bin(rows, shards)), "bin")
              .withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int")))
    # Numbering a shard at once would be one task's work: number its cells, then add what comes before each.
    before = (placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n"))
              .drop("n"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    return (placed.withColumn("place", place).join(F.broadcast(before), ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot")))
