"""Finding vectors that point almost the same way.

Every unit vector is turned by one random rotation and kept as a code: the signs of its
coordinates, and the correction factor that makes inner products with the code unbiased
estimates of those with the vector.  An estimate misses by no more than a bound that
follows from the factor, so most pairs are ruled out on codes alone; only pairs whose
bound reaches the threshold are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.links import block_pairs, roots
from marketlake.llm.staging import cut
from marketlake.session import ship_package

BLOCK = 2048  # vectors on each side of a task
EXACT = 100_000  # pairs computed exactly at a time


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """The same random orthogonal matrix wherever it is needed."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign codes of unit vectors and their correction factors.

    The factor is the inner product of the turned vector with its normalised signs.
    """
    turned = unit @ rotation(unit.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(unit.shape[1])


def estimate(turned: np.ndarray, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Unbiased inner products of turned vectors with encoded ones."""
    size = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    return (turned.astype(np.float32) @ signs.T) / (np.sqrt(size) * factors)[None, :]


def lowest_estimate(threshold: float, factors: np.ndarray) -> np.ndarray:
    """What the estimate of a pair at or above ``threshold`` reaches at least.

    The part of the code across its vector has the length ``sqrt(1 - factor**2)``, and the
    part of the other vector across it ``sqrt(1 - threshold**2)`` at most.
    """
    across = np.sqrt(np.maximum(0, 1 - factors ** 2)) / factors
    return threshold - np.sqrt(max(0.0, 1 - threshold ** 2)) * across - 1e-4


def _codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        codes, factors = [None] * len(batch), np.zeros(len(batch))
        for _, places in batch.groupby("size").indices.items():
            vectors = np.stack(batch["vector"].iloc[places].to_list()).astype(np.float64)
            code, factor = encode(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
            for i, c, f in zip(places, code, factor):
                codes[i], factors[i] = c.tobytes(), f
        yield batch.assign(code=codes, factor=factors)


def _compare(threshold: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        vectors = np.stack(rows["vector"].to_list()).astype(np.float64)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        codes = np.stack([np.frombuffer(c, np.uint8) for c in rows["code"]])
        factors, own = rows["factor"].to_numpy(), rows["own"].to_numpy()
        first = np.flatnonzero(own == rows["low"][0])
        second = np.flatnonzero(own == rows["high"][0])
        linked = np.zeros((len(rows), len(rows)), bool)
        least, turned = lowest_estimate(threshold, factors[second]), unit @ rotation(unit.shape[1])
        for start in range(0, len(first), 256):
            part = first[start:start + 256]
            a, b = np.nonzero(estimate(turned[part], codes[second], factors[second]) >= least[None, :])
            a, b = part[a], second[b]
            for k in range(0, len(a), EXACT):
                x, y = a[k:k + EXACT], b[k:k + EXACT]
                near = np.einsum("ij,ij->i", unit[x], unit[y]) >= threshold
                linked[x[near], y[near]] = True
        linked |= linked.T
        np.fill_diagonal(linked, False)
        root, ids = roots(linked), rows["id"].to_numpy()
        links = linked @ rows["copies"].to_numpy(np.float64)
        return pd.DataFrame({"a": ids[root], "b": ids, "links": links.astype(np.int64)})[links > 0]
    return run


def embedding_dedup(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Vectors of the same label and size link when their cosine is at least ``threshold``;
    every such pair is found.  ``component_id`` is the smallest id that links reach, the
    vector's own included, and the vector with that id is kept.  Vectors that are null, zero
    or hold null or non-finite components, and those with a null label, link with nothing.
    Equal vectors are compared once.  Ids must not be null and are taken as unique.  Other columns
    are ignored.
    """
    ship_package(vectors.sparkSession)
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False)) & F.exists(
        "vector", lambda x: x != 0)
    usable = rows.filter(F.coalesce(sound, F.lit(False)))
    # Adding zero makes -0.0 equal to 0.0.
    usable = usable.withColumn("vector", F.transform("vector", lambda x: x.cast("double") + 0.0))
    distinct = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    coded = distinct.withColumn("size", F.size("vector"))
    coded = cut(coded.mapInPandas(_codes, f"{', '.join(f'{n} {t}' for n, t in coded.dtypes)}, code binary, factor double"))

    blocks = coded.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    sides = block_pairs(coded.join(blocks, ["label", "size"]), F.col("blocks"), "id")
    near = cut(sides.groupBy("label", "size", "low", "high").applyInPandas(
        _compare(threshold), f"a {kind}, b {kind}, links long"))
    links = near.groupBy(F.col("b").alias("id")).agg(F.sum("links").alias("links"))
    classes = (coded.join(links, "id", "left").join(connected_components(near), "id", "left")
               .select("label", "vector", F.coalesce("links", F.lit(0)).alias("links"), "copies",
                       F.coalesce("component_id", "id").alias("component_id")))
    known = usable.join(classes, ["label", "vector"]).select(
        "id", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    return (rows.select("id").join(known, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
