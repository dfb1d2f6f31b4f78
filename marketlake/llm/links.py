"""Comparing the members of a group block by block, without listing the pairs that link."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, blocks: Column, id_col: str) -> DataFrame:
    """Send every row to each pair of blocks that its own block is part of.

    Adds ``own, low, high``.  Two rows of a group meet in exactly one pair: the one whose
    ``low`` and ``high`` are their blocks.
    """
    own = F.pmod(F.xxhash64(F.lit("block"), F.col(id_col)), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int")))
    return (members.withColumn("own", own).withColumn("other", other)
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other"))


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected with."""
    root = np.where(linked.any(axis=1), -1, np.arange(len(linked)))
    for start in range(len(linked)):
        if root[start] < 0:
            root[start], front = start, np.array([start])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
                root[front] = start
    return root
