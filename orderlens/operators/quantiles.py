"""Exact and approximate quantiles that stay distributed.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer, so a global quantile over billions of lines lands in a single
task.  ``exact_quantiles`` instead narrows down on the wanted order
statistics with a few scans, each a plain filter plus a group-by on a bucket
number:

1. one aggregate gives each group's count, minimum and maximum;
2. every scan splits each open interval into equal-width buckets, counts the
   values per bucket, and keeps the bucket holding the wanted rank;
3. once an interval holds at most ``leaf_size`` values (or a single distinct
   value) those values are gathered, sorted and the rank is read off.

The per-round state is one row per (group, rank).  The driver holds it for up
to ``DRIVER_GROUPS`` groups; for more it is a distributed table, joined to the
values in every round.  Results use linear interpolation between
order statistics: ``x[floor(h)] + (h - floor(h)) * (x[floor(h)+1] - x[floor(h)])``
with ``h = (n - 1) * p``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DRIVER_GROUPS = 10_000


@dataclass
class _Target:
    key: tuple
    rank: int          # 0-based order statistic wanted
    lo: float
    hi: float
    below: int         # values of the group strictly below the interval
    count: int         # values inside the interval
    value: float | None = None
    done: bool = False


def _group_key(row, by: Sequence[str]) -> tuple:
    return tuple(row[c] for c in by)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    buckets: int = 1024,
    leaf_size: int = 4096,
    max_rounds: int = 64,
) -> DataFrame:
    """Linearly interpolated quantiles of ``value_col`` (nulls skipped).

    Returns one row per group and probability: the ``by`` columns, ``prob``,
    ``n`` (non-null values) and ``quantile``.  Groups without values are
    absent, except that a global quantile of no values is one null row per
    probability.  Each round scans ``df`` again, so callers cache it when it
    is expensive to recompute.  Very many groups need a checkpoint folder.
    """
    spark = df.sparkSession
    by = list(by)
    vals = df.select(*by, F.col(value_col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    stats = vals.groupBy(*by).agg(
        F.count("_x").alias("n"), F.min("_x").alias("mn"), F.max("_x").alias("mx")
    )
    stat_rows = stats.limit(DRIVER_GROUPS + 1).collect()
    if len(stat_rows) > DRIVER_GROUPS:
        return _quantiles_of_many(vals, by, stats, probs, buckets, leaf_size, max_rounds)
    groups = [(_group_key(r, by), r["n"], r["mn"], r["mx"]) for r in stat_rows]
    out = _select(spark, vals, by, groups, probs, buckets, leaf_size, max_rounds)

    key_fields = [df.schema[c] for c in by]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [
            T.StructField("prob", T.DoubleType()),
            T.StructField("n", T.LongType()),
            T.StructField("quantile", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(out, schema)


def _quantiles_of_many(
    vals: DataFrame, by: list[str], stats: DataFrame, probs: Sequence[float], buckets: int, leaf_size: int, max_rounds: int
) -> DataFrame:
    """Exact quantiles of any number of groups, with the selection's state in a table.

    A state row is an interval of a group's values: the wanted ``ranks`` in it,
    the number of values ``below`` it and ``inside`` it, and its ends.  Only
    intervals of at most ``leaf_size`` values are ever gathered, so a group may
    hold any share of all values.
    """
    place = {float(p): (F.col("n") - 1) * F.lit(float(p)) for p in probs}
    near = [r for h in place.values() for r in (F.floor(h), F.least(F.floor(h) + 1, F.col("n") - 1))]
    stats = stats.checkpoint()
    state = stats.select(*by, F.array_distinct(F.array(*near)).alias("ranks"), F.lit(0).cast("long").alias("below"), F.col("n").alias("inside"), "mn", "mx")
    is_open = (F.col("inside") > leaf_size) & (F.col("mn") < F.col("mx"))
    interval = [*by, "ranks", "below"]

    def values_in(intervals: DataFrame) -> DataFrame:
        own = intervals.withColumnsRenamed({c: f"_{i}" for i, c in enumerate(by)})
        same = [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(by)]
        return vals.join(own, [*same, F.col("_x").between(F.col("mn"), F.col("mx"))])

    settled = state.where(~is_open)
    for _ in range(max_rounds):
        state = state.where(is_open)
        if state.isEmpty():
            break
        # Halves, because the width of an interval may exceed the largest double.
        share = (F.col("_x") / 2 - F.col("mn") / 2) / (F.col("mx") / 2 - F.col("mn") / 2)
        bucket = F.least(F.floor(share * buckets), F.lit(buckets - 1)).alias("bucket")
        counts = values_in(state).groupBy(*interval, bucket).agg(F.count("*").alias("inside"), F.min("_x").alias("mn"), F.max("_x").alias("mx"))
        first = F.col("below") + F.sum("inside").over(Window.partitionBy(*interval).orderBy("bucket")) - F.col("inside")
        placed = counts.withColumn("first", first)
        held = F.filter("ranks", lambda r: (r >= F.col("first")) & (r < F.col("first") + F.col("inside")))
        state = placed.select(*by, held.alias("ranks"), F.col("first").alias("below"), "inside", "mn", "mx").where(F.size("ranks") > 0).checkpoint()
        settled = settled.unionByName(state.where(~is_open))
    else:
        raise RuntimeError("exact_quantiles did not converge")

    constant = F.col("mn") == F.col("mx")
    leaves = values_in(settled.where(~constant)).groupBy(*interval).agg(F.sort_array(F.collect_list("_x")).alias("xs"))
    known = lambda value: F.explode(F.transform("ranks", lambda r: F.struct(r.alias("rank"), value(r).alias("value")))).alias("found")
    found = leaves.select(*by, known(lambda r: F.get("xs", (r - F.col("below")).cast("int")))).unionByName(
        settled.where(constant).select(*by, known(lambda r: F.col("mn")))
    )
    # Two ranks per probability at most, so the map of a group is small.
    groups = found.unionByName(stats.select(*by, F.struct(F.lit(-1).cast("long").alias("rank"), F.col("n").cast("double").alias("value")).alias("found")))
    read = groups.groupBy(*by).agg(F.map_from_entries(F.collect_list("found")).alias("values"))
    read = read.withColumn("n", F.element_at("values", F.lit(-1).cast("long")).cast("long"))

    def quantile(h: Column) -> Column:
        low, high = F.element_at("values", F.floor(h)), F.element_at("values", F.least(F.floor(h) + 1, F.col("n") - 1))
        part = h - F.floor(h)
        return F.when((part == 0) | (low == high), low).otherwise(low + part * (high - low))

    rows = F.explode(F.array(*[F.struct(F.lit(p).alias("prob"), quantile(h).alias("quantile")) for p, h in place.items()]))
    return read.select(*by, "n", rows.alias("q")).select(*by, "q.prob", "n", "q.quantile")


def quantiles_with_stats(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    n: int,
    mn: float | None,
    mx: float | None,
    buckets: int = 1024,
    leaf_size: int = 4096,
    max_rounds: int = 64,
) -> list[float | None]:
    """Global quantiles when count, min and max of the non-null values are
    already known (for example from an aggregate the caller needed anyway)."""
    vals = df.select(F.col(value_col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    rows = _select(df.sparkSession, vals, [], [((), n, mn, mx)], probs, buckets, leaf_size, max_rounds)
    return [r[-1] for r in rows]


def order_statistics(df: DataFrame, value_col: str, ranks: Sequence[int]) -> list[float]:
    """The values at the given 0-based ``ranks`` of the sorted non-null values.

    Like :func:`exact_quantiles`, a few scans of ``df``.  Ranks beyond the
    values raise an ``IndexError``.
    """
    vals = df.select(F.col(value_col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    n, mn, mx = vals.agg(F.count("_x"), F.min("_x"), F.max("_x")).first()
    if any(not 0 <= rank < n for rank in ranks):
        raise IndexError(f"ranks must lie between 0 and {n - 1}")
    targets = {rank: _Target((), rank, mn, mx, 0, n, mn if mn == mx else None, mn == mx) for rank in ranks}
    _narrow(df.sparkSession, vals, [], targets, buckets=1024, leaf_size=4096, max_rounds=64)
    return [targets[rank].value for rank in ranks]


def _select(spark, vals, by, groups, probs, buckets, leaf_size, max_rounds):
    targets: dict[tuple, _Target] = {}
    plan: list[tuple[tuple, float, int, int, float]] = []
    for key, n, mn, mx in groups:
        if not n:
            plan.extend((key, p, -1, -1, 0.0) for p in probs)
            continue
        for p in probs:
            h = (n - 1) * p
            r0 = int(math.floor(h))
            r1 = min(r0 + 1, n - 1)
            plan.append((key, p, r0, r1, h - r0))
            for rk in (r0, r1):
                if (key, rk) not in targets:
                    t = _Target(key, rk, mn, mx, 0, n)
                    if mn == mx:
                        t.value, t.done = mn, True
                    targets[(key, rk)] = t

    _narrow(spark, vals, by, targets, buckets, leaf_size, max_rounds)

    counts = {key: n for key, n, _, _ in groups}
    out = []
    for key, p, r0, r1, frac in plan:
        if r0 < 0:
            out.append((*key, float(p), 0, None))
            continue
        x0, x1 = targets[(key, r0)].value, targets[(key, r1)].value
        q = x0 if frac == 0 or x0 == x1 else x0 + frac * (x1 - x0)
        out.append((*key, float(p), int(counts[key]), float(q)))
    return out


def _attach(spark, vals, by, chosen, key_types):
    """Pair each value with the open intervals containing it, as (_tid, _lo, _hi).

    Without groups the few intervals are literals in the plan; with groups
    they form a small table (bounded by DRIVER_GROUPS) joined on the group keys
    by broadcast.
    """
    if not by:
        arr = F.array(
            *[
                F.struct(
                    F.lit(i).alias("_tid"), F.lit(float(t.lo)).alias("_lo"), F.lit(float(t.hi)).alias("_hi")
                )
                for i, t in chosen
            ]
        )
        inside = F.filter(arr, lambda s: (F.col("_x") >= s["_lo"]) & (F.col("_x") <= s["_hi"]))
        return vals.select("_x", F.explode(inside).alias("_t")).select("_x", "_t.*")
    rows = [(*t.key, i, float(t.lo), float(t.hi)) for i, t in chosen]
    schema = T.StructType(
        [T.StructField(c, dtype) for c, dtype in zip(by, key_types)]
        + [
            T.StructField("_tid", T.IntegerType()),
            T.StructField("_lo", T.DoubleType()),
            T.StructField("_hi", T.DoubleType()),
        ]
    )
    tf = F.broadcast(spark.createDataFrame(rows, schema))
    cand = vals.join(tf, on=[vals[c].eqNullSafe(tf[c]) for c in by], how="inner")
    return cand.select("_x", "_tid", "_lo", "_hi").where(F.col("_x").between(F.col("_lo"), F.col("_hi")))


def _narrow(spark, vals, by, targets, buckets, leaf_size, max_rounds):
    key_types = [vals.schema[c].dataType for c in by]
    ordered = list(targets.values())
    for _ in range(max_rounds):
        open_targets = [(i, t) for i, t in enumerate(ordered) if not t.done]
        if not open_targets:
            return
        leaves = [(i, t) for i, t in open_targets if t.count <= leaf_size]
        wide = [(i, t) for i, t in open_targets if t.count > leaf_size]
        if leaves:
            picked = (
                _attach(spark, vals, by, leaves, key_types)
                .groupBy("_tid")
                .agg(F.sort_array(F.collect_list("_x")).alias("xs"))
                .collect()
            )
            got = {r["_tid"]: r["xs"] for r in picked}
            for i, t in leaves:
                t.value, t.done = got[i][t.rank - t.below], True
        if not wide:
            continue
        cand = _attach(spark, vals, by, wide, key_types)
        width = F.col("_hi") - F.col("_lo")
        bucket = F.least(
            F.floor((F.col("_x") - F.col("_lo")) / width * buckets).cast("int"), F.lit(buckets - 1)
        )
        hist = (
            cand.withColumn("_b", F.when(width > 0, bucket).otherwise(F.lit(0)))
            .groupBy("_tid", "_b")
            .agg(F.count("*").alias("c"), F.min("_x").alias("bmin"), F.max("_x").alias("bmax"))
            .collect()
        )
        by_tid: dict[int, list] = {}
        for h in hist:
            by_tid.setdefault(h["_tid"], []).append(h)
        for i, t in wide:
            running = t.below
            for h in sorted(by_tid.get(i, []), key=lambda r: r["_b"]):
                if running + h["c"] > t.rank:
                    t.below, t.lo, t.hi, t.count = running, h["bmin"], h["bmax"], h["c"]
                    if t.lo == t.hi:
                        t.value, t.done = t.lo, True
                    break
                running += h["c"]
    raise RuntimeError("exact_quantiles did not converge")


def approx_quantiles(
    df: DataFrame, value_col: str, probs: Sequence[float], accuracy: int = 10_000
) -> list[float | None]:
    """Approximate quantiles (Greenwald-Khanna sketch, mergeable across tasks).

    Each returned value is a value of the column whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    row = df.agg(
        F.percentile_approx(F.col(value_col).cast("double"), list(probs), accuracy).alias("q")
    ).collect()[0]
    return list(row["q"]) if row["q"] is not None else [None] * len(probs)
