"""Near-duplicate vectors and nearest neighbours against brute force."""

import numpy as np

from orderlens.llm.nearest import build_index, search_index
from orderlens.llm.vector_duplicates import near_duplicate_vectors

VECTORS = "vec_id long, embedding array<float>, label int"
ODD = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None] * 8, 1), (904, [1.0, 2.0], 1), (905, [], 1)]


def made_vectors(n, seed):
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((n // 6, 8))
    near = centres[draw.integers(0, len(centres), n)] + 0.15 * draw.standard_normal((n, 8))
    near[3] = near[2]
    return near.astype(np.float32)


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("orderlens.llm.vector_duplicates.BLOCK_ROWS", 9)
    vectors = made_vectors(240, 1)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [*ODD, (906, vectors[0].tolist(), None)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    same = np.arange(240) % 2
    linked = (unit @ unit.T >= 0.93) & (same[:, None] == same) & ~np.eye(240, dtype=bool)
    root = np.arange(240)
    for _ in range(240):
        root = np.minimum(root, np.where(linked, root, 999).min(axis=1))
    assert [found[i].n_links for i in range(240)] == linked.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(240)] == root.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 907)) and len(found) == 247


def test_nearest_neighbours_reach_recall(spark, monkeypatch):
    monkeypatch.setattr("orderlens.llm.nearest.SHARD_ROWS", 300)
    vectors = made_vectors(900, 2)
    rows = spark.createDataFrame([*((i, v.tolist(), 0) for i, v in enumerate(vectors)), *ODD], VECTORS)
    found = search_index(build_index(rows, most=6), rows.where("vec_id % 20 = 0 or vec_id >= 900"), nearest=5).toPandas()
    points, hits = vectors.astype(float), 0
    for query, own in found[found["query_id"] < 900].groupby("query_id"):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        own = own.sort_values("rank")
        assert np.allclose(own["score"], far[own["vec_id"]]) and own["score"].is_monotonic_increasing
        far[query] = np.inf
        hits += len(set(np.argsort(far)[:5]) & set(own["vec_id"]))
    assert hits >= 0.9 * 5 * 45
    assert search_index(build_index(rows.limit(0), most=6), rows, nearest=5).count() == 0
