"""The cell index reaches a spherical k-means fixed point; probing every cell is exact search."""

import os

import numpy as np

from marketlake.operators import ann, search
from marketlake.plans import queries as q


def test_index_is_a_fixed_point(spark, root):
    d = os.path.join(root, "sf0.01")
    chunks = q.raw(spark, d, "chunk_vectors")
    index = ann.build_index(spark, chunks, cells=8)
    units = ann.unit_vectors(chunks).select("id", "unit").toPandas()
    cells = index.assignments(spark).toPandas()
    m = units.merge(cells, on="id")
    assert len(m) == len(units) == len(cells)
    u = np.stack(m["unit"].to_numpy())
    dots = u @ index.centroids.T
    own = dots[np.arange(len(m)), m["cell"].to_numpy()]
    assert (dots.max(axis=1) - own).max() <= 1e-6
    assert set(m["cell"]) == set(range(len(index.centroids)))
    for c in range(len(index.centroids)):
        mean = u[m["cell"].to_numpy() == c].sum(axis=0)
        assert np.abs(mean / np.linalg.norm(mean) - index.centroids[c]).max() < 1e-6


def test_probing_all_cells_equals_exact_search(spark, root):
    d = os.path.join(root, "sf0.01")
    chunks, arts = q.raw(spark, d, "chunk_vectors"), q.articles(spark, d)
    requests = q.raw(spark, d, "search_requests")
    index = ann.build_index(spark, chunks, cells=8)
    approx = ann.ann_search(spark, requests, chunks, arts, index, nprobe=8)
    exact = search.semantic_search(requests, chunks, arts)
    key = lambda r: (r["query_id"], r["rank"], r["chunk_id"])
    got, want = sorted(map(key, approx.collect())), sorted(map(key, exact.collect()))
    assert got == want


def test_default_probe_recall(spark, root):
    d = os.path.join(root, "sf0.01")
    chunks, arts = q.raw(spark, d, "chunk_vectors"), q.articles(spark, d)
    requests = q.raw(spark, d, "search_requests")
    index = ann.build_index(spark, chunks)
    approx = ann.ann_search(spark, requests, chunks, arts, index)
    exact = search.semantic_search(requests, chunks, arts)
    recall = ann.recall_at_k(approx, exact).agg({"recall": "avg"}).first()[0]
    assert recall >= 0.9


def test_recall_report(spark, root):
    d = os.path.join(root, "sf0.01")
    requests, chunks = q.raw(spark, d, "search_requests"), q.raw(spark, d, "chunk_vectors")
    every = ann.recall_report(spark, requests, chunks, ann.build_index(spark, chunks, cells=8), nprobe=8).collect()
    assert {r.recall for r in every} <= {1.0, None} and any(r.recall for r in every)
    usual = [r.recall for r in q.ann_index_build_recall(spark, d).collect() if r.recall is not None]
    assert sum(usual) / len(usual) >= 0.9


def test_stored_vectors_are_read_in_place():
    import pyarrow as pa
    values = np.arange(3 * ann.PIECE_ROWS * 2, dtype="float64")
    rows = pa.record_batch({"unit": pa.ListArray.from_arrays(np.arange(0, len(values) + 1, 2, dtype="int32"), pa.array(values))})
    parts = [ann._matrix(part["unit"]) for part in ann._pieces(iter([rows]))]
    assert len(parts) == 3 and all(np.shares_memory(part, values) for part in parts)
    assert np.array_equal(np.concatenate(parts), values.reshape(-1, 2))
