"""Keyed changes: pick one version per key, upsert, insert-if-new.

Each operator is a pure function of ``(current, changes)``; sinks persist the
result.  One version per key is chosen with a ``max``/``min`` over a struct
whose leading fields are the ordering columns, which Spark aggregates
partially on the map side, so a hot key never reaches the shuffle as more
than one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 latest: bool = True) -> DataFrame:
    """One row per key: the greatest (``latest``) or least row by ``order``.

    Remaining columns break exact ties, so the choice is deterministic.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = F.max(packed) if latest else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_pick"))
    return out.select(*keys, *[F.col("_pick")[c].alias(c) for c in order + rest]).select(*df.columns)


def upsert_latest(current: DataFrame, changes: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Last write wins by ``order``; a late change with an older order key loses."""
    return pick_per_key(current.unionByName(changes), keys, order, latest=True)


def keep_earliest(current: DataFrame, changes: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """First write wins by ``order``: a stored key keeps its earliest version."""
    return pick_per_key(current.unionByName(changes), keys, order, latest=False)


def new_rows_only(rows: DataFrame, stored: DataFrame, keys: Sequence[str] | str = "id") -> DataFrame:
    """Rows whose key is not stored yet (anti join)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return rows.join(stored.select(*keys), on=keys, how="left_anti")


def existing_ids(rows: DataFrame, stored: DataFrame, keys: Sequence[str] | str = "id") -> DataFrame:
    """Rows whose key is already stored (semi join)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return rows.join(stored.select(*keys), on=keys, how="left_semi")


def delete_keys(current: DataFrame, removals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return current.join(removals.select(*keys), on=list(keys), how="left_anti")


def combine_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches of the same shape, tagging each with its batch number."""
    out = None
    for n, b in enumerate(batches):
        tagged = b.withColumn("batch", F.lit(n))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def records_upsert(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Raw records (``id, payload, synced_at`` plus page order): the latest version per id wins."""
    return upsert_latest(current, changes, ["id"], ["synced_at", "page_id", "position"])
