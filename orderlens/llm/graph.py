"""A robust-pruned directed graph over one shard of vectors.

Built as in Subramanya et al. 2019 (DiskANN): every vector looks for its place
by a greedy search in the graph so far; of the vectors it meets it keeps
neighbours in diverse directions, dropping one that lies much closer to a
neighbour already kept; links are made both ways.  Many vectors are searched
and pruned at a time with array operations.
"""

from __future__ import annotations

import numpy as np

from orderlens.workers import ship_with_tasks

ship_with_tasks(__name__)

DEGREE = 24
BUILD_BEAM = 40
ALPHA = 1.2
BATCH = 256


def distances(vectors: np.ndarray, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distance of each point to the vectors listed in its row of ``ids``; infinite where an id is -1."""
    found = np.einsum("qkd,qkd->qk", vectors[ids], vectors[ids]) - 2 * np.einsum("qkd,qd->qk", vectors[ids], points)
    found += np.einsum("qd,qd->q", points, points)[:, None]
    return np.where(ids < 0, np.inf, np.maximum(found, 0))


def _unique(ids: np.ndarray) -> np.ndarray:
    """The ids of each row with repeated ones replaced by -1."""
    order = np.argsort(ids, axis=1, kind="stable")
    ordered = np.take_along_axis(ids, order, 1)
    ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
    return ordered


def search(vectors: np.ndarray, graph: np.ndarray, entries: np.ndarray, points: np.ndarray, beam: int) -> np.ndarray:
    """Beam search: for each point the ``beam`` nearest vectors met, nearest first, -1 where there are fewer."""
    ids = np.full((len(points), beam), -1)
    ids[:, : len(entries)] = entries
    far = distances(vectors, points, ids)
    done = ids < 0
    rows = np.arange(len(points))
    while True:
        waiting = np.where(done, np.inf, far)
        nearest = waiting.argmin(axis=1)
        active = np.isfinite(waiting[rows, nearest])
        if not active.any():
            return np.take_along_axis(ids, np.argsort(far, axis=1, kind="stable"), 1)
        live = rows[active]
        at = nearest[active]
        done[live, at] = True
        new = graph[ids[live, at]]
        new = np.where((new[:, :, None] == ids[live][:, None, :]).any(axis=2), -1, new)
        all_ids = np.concatenate([ids[live], new], axis=1)
        all_far = np.concatenate([far[live], distances(vectors, points[live], new)], axis=1)
        all_done = np.concatenate([done[live], new < 0], axis=1)
        best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        ids[live], far[live], done[live] = (np.take_along_axis(x, best, 1) for x in (all_ids, all_far, all_done))


def prune(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Neighbours of the vectors ``own``: nearest first, without those much closer to one already chosen."""
    candidates = _unique(np.where(candidates == own[:, None], -1, candidates))
    far = distances(vectors, vectors[own], candidates)
    chosen = np.full((len(own), DEGREE), -1)
    rows = np.arange(len(own))
    for k in range(DEGREE):
        nearest = far.argmin(axis=1)
        left = np.isfinite(far[rows, nearest])
        if not left.any():
            break
        pick = np.where(left, candidates[rows, nearest], -1)
        chosen[:, k] = pick
        between = distances(vectors, vectors[pick], candidates)
        far[left[:, None] & (ALPHA**2 * between <= far)] = np.inf
        far[rows, nearest] = np.inf
    return chosen


def build(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbour lists (-1 where there are fewer) and the vectors at which searches begin."""
    n = len(vectors)
    random = np.random.default_rng(n)
    graph = random.integers(0, n, (n, DEGREE))
    centre = ((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin()
    entries = np.unique(np.r_[centre, random.integers(0, n, 7)])
    order = random.permutation(n)
    for start in range(0, n, BATCH):
        own = order[start : start + BATCH]
        met = search(vectors, graph, entries, vectors[own], BUILD_BEAM)
        graph[own] = prune(vectors, own, np.concatenate([met, graph[own]], axis=1))
        back, source = graph[own].ravel(), np.repeat(own, DEGREE)
        source, back = source[back >= 0], back[back >= 0]
        by_target = np.argsort(back, kind="stable")
        source, back = source[by_target], back[by_target]
        targets, first, count = np.unique(back, return_index=True, return_counts=True)
        added = np.full((len(targets), count.max(initial=1)), -1)
        added[np.repeat(np.arange(len(targets)), count), np.arange(len(back)) - np.repeat(first, count)] = source
        graph[targets] = prune(vectors, targets, np.concatenate([graph[targets], added], axis=1))
    return graph, entries
