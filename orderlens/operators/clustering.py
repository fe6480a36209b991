"""Customer clustering: scaling, k-means, assignment, inertia and silhouette.

* ``standardize`` z-scores the five features with the population standard
  deviation (two scalars per feature from one aggregate).
* ``fit_kmeans`` runs k-means from several starts drawn from all customers and
  keeps the lowest inertia.  One scan per step moves the centres of all starts
  (and of every k of a sweep), so steps cost the same for one fit or ninety.
  Between scans each fit moves on by itself, as long as only customers near a
  border between clusters can change sides.
* ``assign_clusters`` gives each customer its nearest centre with plain
  column arithmetic against a bounded list of centres (k rows).
* ``silhouettes`` scores any number of clusterings of the same customers over
  all customers: they are dealt into blocks, pairs of blocks are compared on
  the executors, and each distance is computed once for both customers and all
  clusterings.  The work grows with the square of the customers; a task only
  holds two blocks, which are large so that few copies of a customer travel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.workers import ship_with_tasks

ship_with_tasks(__name__)

MAX_STEPS = 1_000
SETTLED = 1e-10
BORDER_CUSTOMERS = 50_000
BLOCK_CUSTOMERS = 100_000
SPREAD_BLOCKS = 8
TILE = 256
TASK_CUSTOMERS = 2_000_000
CLUSTER_FEATURES = ("recency", "frequency", "monetary", "avg_profit_margin", "customer_value_score")


def z_names(cols: Sequence[str] = CLUSTER_FEATURES) -> list[str]:
    return [f"z_{c}" for c in cols]


def standardize(features: DataFrame, cols: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """customer_id plus z_<feature>: nulls as 0, centred, scaled by the population std."""
    filled = features.select(
        "customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols]
    )
    stats = filled.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    ).first()
    out = []
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None or not s:
            out.append(F.lit(0.0).alias(f"z_{c}"))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"z_{c}"))
    return filled.select("customer_id", *out)


def smallest_id_centroids(scaled: DataFrame, k: int = 8) -> list[list[float]]:
    """Scaled vectors of the k customers with the smallest ids (a top-k), in id order."""
    zc = [c for c in scaled.columns if c.startswith("z_")]
    rows = scaled.orderBy("customer_id").limit(k).collect()
    return [[float(r[c]) for c in zc] for r in rows]


def _sq_dist(zc: Sequence[str], centre: Sequence[float]) -> Column:
    total = None
    for c, v in zip(zc, centre):
        term = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        total = term if total is None else total + term
    return total


def assign_clusters(scaled: DataFrame, centroids: Sequence[Sequence[float]]) -> DataFrame:
    """Nearest centre per customer (lowest number on a tie) with distance and squared distance."""
    zc = [c for c in scaled.columns if c.startswith("z_")]
    options = [
        F.struct(_sq_dist(zc, centre).alias("d2"), F.lit(i).alias("cluster"))
        for i, centre in enumerate(centroids)
    ]
    best = F.least(*options) if len(options) > 1 else options[0]
    return scaled.withColumn("_best", best).select(
        *scaled.columns,
        F.col("_best.cluster").cast("int").alias("cluster"),
        F.sqrt(F.col("_best.d2")).alias("distance"),
        F.col("_best.d2").alias("sq_distance"),
    )


def cluster_inertia(assigned: DataFrame) -> DataFrame:
    """Size and squared-distance sum per cluster, plus a total row with cluster -1."""
    per = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("size"), F.sum("sq_distance").alias("inertia")
    )
    tot = assigned.agg(
        F.lit(-1).alias("cluster"),
        F.count(F.lit(1)).cast("bigint").alias("size"),
        F.coalesce(F.sum("sq_distance"), F.lit(0.0)).alias("inertia"),
    )
    return per.unionByName(tot).select(F.col("cluster").cast("int"), "size", "inertia")


def centroid_means(assigned: DataFrame) -> dict[int, list[float]]:
    """Mean scaled vector of each non-empty cluster (k rows to the driver)."""
    zc = [c for c in assigned.columns if c.startswith("z_")]
    rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in zc]).collect()
    return {r["cluster"]: [float(r[c]) for c in zc] for r in rows}


@dataclass
class KMeansFit:
    """Centres of a k-means fit with their inertia."""

    k: int
    centroids: list[list[float]]
    inertia: float


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre (lowest on a tie) and squared distance to it; ``x`` has a row per feature."""
    label, best = np.zeros(x.shape[1], dtype=np.int64), np.full(x.shape[1], np.inf)
    for i, centre in enumerate(centres):
        d2 = (x[0] - centre[0]) ** 2
        for values, c in zip(x[1:], centre[1:]):
            d2 += (values - c) ** 2
        label[d2 < best] = i
        np.minimum(best, d2, out=best)
    return label, best


def _features(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(i).to_numpy() for i in range(1, batch.num_columns)])


def _draw_starts(scaled: DataFrame, runs: dict[tuple[int, int], int]) -> dict[tuple[int, int], np.ndarray]:
    """k-means++ starts: each next centre is a customer drawn with odds in proportion to its squared distance.

    ``runs`` gives the seed of every (k, restart).  The draws hash the customer
    id, so they do not depend on how customers are spread over tasks.
    """
    zc = [c for c in scaled.columns if c.startswith("z_")]
    starts: dict[tuple[int, int], np.ndarray] = {run: np.empty((0, len(zc))) for run in runs}
    for step in range(max(k for k, _ in runs)):
        growing = [(run, starts[run]) for run in runs if len(starts[run]) == step < run[0]]
        if not growing:
            break
        seeds = np.array([runs[run] * 1_000 + step for run, _ in growing], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

        def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best: dict[int, tuple[float, list[float]]] = {}
            for batch in batches:
                if not batch.num_rows:
                    continue
                x, ids = _features(batch), batch.column(0).to_numpy().view(np.uint64)
                for i, (_, chosen) in enumerate(growing):
                    h = ids ^ seeds[i]
                    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
                    chance = ((h >> np.uint64(11)).astype(float) + 0.5) / 2**53
                    weight = _nearest(x, chosen)[1] if len(chosen) else np.ones(len(h))
                    wait = np.full(len(h), np.inf)
                    np.divide(-np.log(chance), weight, out=wait, where=weight > 0)
                    at = int(wait.argmin())
                    if np.isfinite(wait[at]) and (i not in best or wait[at] < best[i][0]):
                        best[i] = float(wait[at]), x[:, at].tolist()
            yield pa.RecordBatch.from_pydict(
                {"run": pa.array(list(best), pa.int32()), "wait": pa.array([w for w, _ in best.values()], pa.float64()),
                 "x": pa.array([c for _, c in best.values()], pa.list_(pa.float64()))}
            )

        drawn = scaled.mapInArrow(draw, "run int, wait double, x array<double>").groupBy("run").agg(F.min_by("x", "wait").alias("x"))
        for row in drawn.collect():
            run = growing[row["run"]][0]
            starts[run] = np.vstack([starts[run], row["x"]])
    return starts


def _step(points: DataFrame, centres: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Per set of centres: mean and number of the customers nearest to each centre, and the inertia."""
    first = np.cumsum([0, *map(len, centres)])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            x = _features(batch)
            if sums is None:
                sums = np.zeros((first[-1], len(x) + 2))
            for start, own in zip(first, centres):
                label, d2 = _nearest(x, own)
                for column, values in enumerate([*x, d2, None]):
                    sums[start : start + len(own), column] += np.bincount(label, values, len(own))
        if sums is not None:
            yield pa.RecordBatch.from_pydict({"centre": pa.array(range(len(sums)), pa.int32()), "sums": pa.array(list(sums), pa.list_(pa.float64()))})

    # A task sends one row per centre, however many customers it holds.
    total = np.zeros((first[-1], centres[0].shape[1] + 2))
    for row in points.mapInArrow(tally, "centre int, sums array<double>").collect():
        total[row["centre"]] += row["sums"]
    out = []
    for start, own in zip(first, centres):
        mine = total[start : start + len(own)]
        size = mine[:, -1]
        means = np.where(size[:, None] > 0, mine[:, :-2] / np.maximum(size, 1)[:, None], own)
        out.append((means, size, float(mine[:, -2].sum())))
    return out


def _border(centres: list[np.ndarray], most: int):
    """For every set of centres: a task's ``most`` customers nearest to a border, and sums of its others.

    ``width`` is the smallest gap between the nearest and the second nearest
    centre among the others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = [(np.empty((own.shape[1], 0)), np.empty(0), np.empty(0, dtype=np.int64)) for own in centres]
        sums, width = [np.zeros((len(own), own.shape[1] + 1)) for own in centres], np.full(len(centres), np.inf)
        for batch in batches:
            x = _features(batch)
            for i, own in enumerate(centres):
                d = np.sqrt(np.stack([((x - centre[:, None]) ** 2).sum(axis=0) for centre in own]))
                label = d.argmin(axis=0)
                two = np.partition(d, 1, axis=0)[:2] if len(own) > 1 else np.stack([d[0], np.full(len(label), np.inf)])
                held, gap, side = (np.concatenate(pair, axis=-1) for pair in zip(near[i], (x, two[1] - two[0], label)))
                if len(gap) > most:
                    order = np.argpartition(gap, most)
                    far, order = order[most:], order[:most]
                    width[i] = min(width[i], gap[far].min())
                    for column, values in enumerate([*held[:, far], None]):
                        sums[i][:, column] += np.bincount(side[far], values, len(own))
                    held, gap, side = held[:, order], gap[order], side[order]
                near[i] = held, gap, side
        yield pa.RecordBatch.from_pydict(
            {"run": pa.array(range(len(centres)), pa.int32()), "width": pa.array(width), "sums": [s.tobytes() for s in sums], "near": [held.T.tobytes() for held, _, _ in near]}
        )

    return run


def _move_on(centres: list[np.ndarray]):
    """Steps of one fit that are exact for all customers, from its border customers and the sums of the others.

    They end once a centre has moved so far that one of the others could change sides.
    """

    def run(key: tuple, parts: pa.Table) -> pa.Table:
        start = now = centres[key[0].as_py()]
        read = lambda column, width: [np.frombuffer(b, dtype=float).reshape(-1, width) for b in parts.column(column).to_pylist()]
        others = sum(read("sums", start.shape[1] + 1))
        x, width = np.ascontiguousarray(np.concatenate(read("near", start.shape[1])).T), min(parts.column("width").to_pylist())
        for _ in range(MAX_STEPS):
            label, _ = _nearest(x, now)
            total = others + np.stack([np.bincount(label, values, len(now)) for values in [*x, None]], axis=1)
            size = total[:, -1:]
            before, now = now, np.where(size > 0, total[:, :-1] / np.maximum(size, 1), now)
            moved = lambda since: np.sqrt(((now - since) ** 2).sum(axis=1)).max()
            if moved(before) <= SETTLED or 2 * moved(start) >= width:
                break
        return pa.table({"run": pa.array([key[0].as_py()], pa.int32()), "centres": pa.array([now.ravel().tolist()], pa.list_(pa.float64()))})

    return run


def _advance(points: DataFrame, centres: list[np.ndarray], tasks: int) -> list[np.ndarray]:
    """Every set of centres after one or more steps over all customers."""
    parts = points.mapInArrow(_border(centres, max(1, BORDER_CUSTOMERS // tasks)), "run int, width double, sums binary, near binary")
    out = list(centres)
    for row in parts.groupBy("run").applyInArrow(_move_on(centres), "run int, centres array<double>").collect():
        out[row["run"]] = np.array(row["centres"]).reshape(centres[row["run"]].shape)
    return out


def fit_many(scaled: DataFrame, ks: Sequence[int], restarts: int = 10, seed: int = 42) -> dict[int, KMeansFit]:
    """The best of ``restarts`` k-means fits for every k, all moved by the same scans of one cached table.

    A k above the number of distinct customers gives as many clusters as there
    are distinct ones; without customers there is no fit.  A fit that has not
    settled after ``MAX_STEPS`` steps raises an error.
    """
    zc = [c for c in scaled.columns if c.startswith("z_")]
    # Few tasks, as there are many steps; a small table is a single one.
    customers = scaled.count()
    tasks = max(min(scaled.sparkSession.sparkContext.defaultParallelism, customers // 5_000), customers // TASK_CUSTOMERS, 1)
    points = scaled.select(F.xxhash64("customer_id").alias("draw"), *zc).repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    fits: list[KMeansFit] = []
    try:
        centres = _draw_starts(points, {(k, r): seed + r for k in ks for r in range(restarts)})
        centres = {run: start for run, start in centres.items() if len(start)}
        for _ in range(MAX_STEPS):
            if not centres:
                break
            centres = dict(zip(centres, _advance(points, list(centres.values()), tasks)))
            for (run, old), (means, size, inertia) in zip(list(centres.items()), _step(points, list(centres.values()))):
                centres[run] = means
                if np.sqrt(((means - old) ** 2).sum(axis=1)).max() <= SETTLED:
                    fits.append(KMeansFit(run[0], means[size > 0].tolist(), inertia))
                    del centres[run]
    finally:
        points.unpersist()
    if centres:
        raise RuntimeError(f"k-means with k = {min(centres)[0]} did not settle in {MAX_STEPS} steps")
    return {k: min((f for f in fits if f.k == k), key=lambda f: f.inertia) for k in ks if fits}


def fit_kmeans(scaled: DataFrame, k: int = 8, restarts: int = 10, seed: int = 42) -> KMeansFit:
    """Euclidean k-means with several restarts; the lowest inertia wins."""
    return fit_many(scaled, [k], restarts, seed)[k]


def centroid_table(spark, scaled: DataFrame, fit: KMeansFit) -> DataFrame:
    """k rows: cluster, c_<feature> coordinates, size and the fit's inertia."""
    zc = [c for c in scaled.columns if c.startswith("z_")]
    sizes = {
        r["cluster"]: r["size"]
        for r in assign_clusters(scaled, fit.centroids)
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("size"))
        .collect()
    }
    rows = [
        (i, *c, int(sizes.get(i, 0)), fit.inertia) for i, c in enumerate(fit.centroids)
    ]
    cols = ", ".join(f"c_{z[2:]} double" for z in zc)
    return spark.createDataFrame(rows, f"cluster int, {cols}, size bigint, inertia double")


# --- silhouette -------------------------------------------------------------


def _distances(a: np.ndarray, b: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Euclidean distances of the rows of ``a`` to those of ``b``, placed in ``room``."""
    squares_a, squares_b = (a * a).sum(axis=1), (b * b).sum(axis=1)
    d = room[: len(a) * len(b)].reshape(len(a), len(b))
    np.matmul(np.column_stack([a, squares_a, np.ones(len(a))]), np.vstack([-2 * b.T, np.ones(len(b)), squares_b]), out=d)
    # Close rows cancel out in the product, so they are subtracted instead.
    close = np.flatnonzero(d < 1e-9 * (squares_a.max() + squares_b.max()))
    row, column = np.divmod(close, len(b))
    d.flat[close] = ((a[row] - b[column]) ** 2).sum(axis=1)
    return np.sqrt(d, out=d)


def _distance_sums(features: int, counts: list[int], mutual: bool):
    """For a pair of blocks: distances of each scored customer to the other block, summed by cluster.

    ``mutual`` also gives the sums of the other block's customers, from the same distances.
    """

    def side(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        columns = [rows.column(i).to_numpy() for i in range(3, rows.num_columns - 1)]
        labels = columns[features:]
        member = np.concatenate([label[:, None] == np.arange(k) for label, k in zip(labels, counts)], axis=1)
        return np.stack(columns[:features], axis=1), member.astype(float)

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        scored = rows.column("scored")
        ones, others = rows.filter(scored), rows.filter(pc.invert(scored))
        (a, in_a), (b, in_b) = side(ones), side(others)
        both = mutual and key[0] != key[1]
        sums_a, sums_b, room = np.zeros(in_a.shape), np.zeros(in_b.shape), np.empty(TILE * TILE)
        for i in range(0, len(a), TILE):
            for j in range(0, len(b), TILE):
                d = _distances(a[i : i + TILE], b[j : j + TILE], room)
                sums_a[i : i + TILE] += d @ in_b[j : j + TILE]
                if both:
                    sums_b[j : j + TILE] += d.T @ in_a[i : i + TILE]
        found = [(ones, sums_a), (others, sums_b)] if both else [(ones, sums_a)]
        return pa.concat_tables(
            pa.table({"customer_id": t.column("customer_id").cast(pa.string()), **{f"s{c}": sums[:, c] for c in range(sums.shape[1])}}) for t, sums in found
        )

    return run


def anchors_for(max_error: float, confidence: float = 0.99) -> int:
    """Customers to score so that the mean silhouette is off by at most ``max_error``, with the given confidence.

    Scores lie between -1 and 1, so Hoeffding's inequality gives the number for
    any data and any number of customers: 26,492 for an error of 0.02.
    """
    return math.ceil(2 * math.log(2 / (1 - confidence)) / max_error**2)


def silhouettes(points: DataFrame, anchors: int | None = None, seed: int = 17) -> DataFrame:
    """Mean Euclidean silhouette of several clusterings of the same customers.

    ``points`` has ``customer_id``, the ``z_`` columns and ``clusters``, an
    array with the customer's cluster in every clustering.  ``anchors`` scores
    only that many customers, chosen by a hash of their id, against all.
    Returns, per ``position`` in the array: ``silhouette`` (null for fewer than
    two clusters), ``anchors``, ``customers`` and ``clusters``.
    """
    zc = [c for c in points.columns if c.startswith("z_")]
    base = points.select("customer_id", *zc, "clusters", F.xxhash64(F.lit(seed), "customer_id").alias("draw"))
    sizes = base.select(F.posexplode("clusters").alias("position", "cluster")).groupBy("position", "cluster").count()
    found = {(r["position"], r["cluster"]): r["count"] for r in sizes.collect()}
    positions = sorted({p for p, _ in found})
    counts = [1 + max(c for p, c in found if p == position) for position in positions]
    n = sum(size for (p, _), size in found.items() if p == 0)
    scored = base if anchors is None or anchors >= n else base.orderBy("draw", "customer_id").limit(anchors)
    used = n if anchors is None else min(anchors, n)
    # Small tables are split too, so that all tasks have work.
    down, across = (max(1, math.ceil(size / BLOCK_CUSTOMERS), min(SPREAD_BLOCKS, size // TILE)) for size in (used, n))
    mutual = used == n
    block = lambda blocks: F.pmod("draw", F.lit(blocks)).cast("int")
    until = lambda first, last: F.explode(F.sequence(first, last))
    own = [*zc, *[F.col("clusters")[p].cast("int").alias(f"c{p}") for p in positions]]
    i, j = block(down), block(across)
    sides = scored.select(i.alias("i"), until(i if mutual else F.lit(0), F.lit(across - 1)).alias("j"), F.lit(True).alias("scored"), *own, "customer_id").union(
        base.select(until(F.lit(0), j if mutual else F.lit(down - 1)).alias("i"), j.alias("j"), F.lit(False), *own, "customer_id")
    )
    columns = range(sum(counts))
    kinds = ", ".join(["customer_id string", *[f"s{c} double" for c in columns]])
    parts = sides.groupBy("i", "j").applyInArrow(_distance_sums(len(zc), counts, mutual), kinds)
    sums = parts.groupBy("customer_id").agg(*[F.sum(f"s{c}").alias(f"s{c}") for c in columns]).select("customer_id", F.array(*[f"s{c}" for c in columns]).alias("sums"))
    rows = scored.select("customer_id", "clusters").join(sums, "customer_id")
    scores, start = [], 0
    for position, k in zip(positions, counts):
        own_cluster = F.col("clusters")[position]
        size = [found.get((position, c), 0) for c in range(k)]
        own_size = F.array(*map(F.lit, size))[own_cluster]
        a = F.col("sums")[own_cluster + start] / F.nullif(own_size - 1, F.lit(0))
        means = [F.when(own_cluster != c, F.col("sums")[start + c] / size[c]) for c in range(k) if size[c]]
        b = F.array_min(F.array(*means)) if means else F.lit(None).cast("double")
        score = F.when(a.isNull() | (F.greatest(a, b) == 0), 0.0).otherwise((b - a) / F.greatest(a, b))
        scores.append(F.avg(F.when(F.lit(sum(map(bool, size)) > 1), score)).alias(f"s{position}"))
        start += k
    kinds = "position int, silhouette double, anchors bigint, customers bigint, clusters int"
    means = rows.agg(*scores).first() if scores else []
    return points.sparkSession.createDataFrame(
        [(p, means[i], used, n, sum(1 for q, _ in found if q == p)) for i, p in enumerate(positions)], kinds
    )


def silhouette(assigned: DataFrame, anchors: int | None = None, seed: int = 17) -> DataFrame:
    """Mean silhouette of one clustering, as one row: silhouette, anchors, customers, clusters."""
    found = silhouettes(assigned.withColumn("clusters", F.array("cluster")), anchors, seed).drop("position")
    empty = found.sparkSession.createDataFrame([(None, 0, 0, 0)], found.schema)
    return found if found.count() else empty


# --- model selection ---------------------------------------------------------


def cluster_sweep(
    scaled: DataFrame, max_clusters: int = 10, restarts: int = 10, seed: int = 42, max_error: float | None = None
) -> tuple[DataFrame, dict[int, KMeansFit]]:
    """Inertia and silhouette of the best fit for each k from 2 to max_clusters.

    The silhouettes are exact by default, which takes work that grows with the
    square of the customers.  With ``max_error`` they are estimates that keep
    to that error (see :func:`anchors_for`), in work that grows in proportion.
    k stops at the number of distinct customers.  Returns the table (k,
    inertia, silhouette) and the fits, so the winner can be reused.
    """
    spark = scaled.sparkSession
    fits = fit_many(scaled, range(2, max_clusters + 1), restarts, seed)
    fits = {k: fit for k, fit in fits.items() if len(fit.centroids) == k}
    scores: dict[int, float] = {}
    if fits:
        zc = [c for c in scaled.columns if c.startswith("z_")]
        labels = [
            F.least(*[F.struct(_sq_dist(zc, c).alias("d2"), F.lit(i).alias("cluster")) for i, c in enumerate(fit.centroids)])["cluster"]
            for fit in fits.values()
        ]
        nearest = scaled.withColumn("clusters", F.array(*labels)).persist(StorageLevel.MEMORY_AND_DISK)
        found = silhouettes(nearest, None if max_error is None else anchors_for(max_error)).collect()
        nearest.unpersist()
        scores = {list(fits)[r["position"]]: r["silhouette"] for r in found}
    rows = [(k, fit.inertia, scores[k]) for k, fit in fits.items()]
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double"), fits


def choose_k(sweep: DataFrame) -> DataFrame:
    """The k with the highest silhouette (smallest k on a tie)."""
    return sweep.where(F.col("silhouette").isNotNull()).orderBy(F.desc("silhouette"), F.asc("k")).limit(1)


def ranked_clusters(assigned: DataFrame, features: DataFrame) -> dict[int, int]:
    """Renumber clusters by descending mean value score (k rows), for stable labels."""
    rows = (
        assigned.select("customer_id", "cluster")
        .join(features.select("customer_id", "customer_value_score"), "customer_id")
        .groupBy("cluster")
        .agg(F.avg("customer_value_score").alias("v"))
        .collect()
    )
    order = sorted(rows, key=lambda r: (-(r["v"] if r["v"] is not None else -math.inf), r["cluster"]))
    return {r["cluster"]: i for i, r in enumerate(order)}


def renumber(assigned: DataFrame, mapping: dict[int, int]) -> DataFrame:
    """Apply a cluster renumbering (k entries, inlined as a map literal)."""
    m = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return assigned.withColumn("cluster", m[F.col("cluster")].cast("int"))
