"""Distributed exact quantiles against sorting the values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators import quantiles
from orderlens.operators.quantiles import approx_quantiles, exact_quantiles


def linear_quantile(values, p):
    xs = sorted(values)
    h = (len(xs) - 1) * p
    lo = int(np.floor(h))
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


@pytest.mark.parametrize("leaf_size", [4096, 3])
def test_global_quantiles_match_sorting(spark, leaf_size):
    rng = np.random.default_rng(3)
    values = list(np.round(rng.lognormal(3, 1, 5000), 2)) + [0.0] * 700 + [None] * 50
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r.prob: r.quantile for r in exact_quantiles(df, "x", probs, leaf_size=leaf_size, buckets=8).collect()}
    clean = [v for v in values if v is not None]
    for p in probs:
        assert got[p] == pytest.approx(linear_quantile(clean, p), rel=1e-12, abs=1e-12)


def test_grouped_quantiles_with_ties_and_single_values(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 5.0), ("b", 5.0), ("b", 5.0), ("c", 7.5),
            ("d", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r.g, r.prob): r.quantile for r in exact_quantiles(df, "x", [0.25, 0.5, 0.75], by=["g"]).collect()}
    assert got[("a", 0.25)] == pytest.approx(1.75)
    assert got[("a", 0.5)] == pytest.approx(2.5)
    assert got[("a", 0.75)] == pytest.approx(4.75)
    assert got[("b", 0.5)] == 5.0
    assert got[("c", 0.75)] == 7.5
    assert ("d", 0.5) not in got


def test_empty_input_gives_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    rows = exact_quantiles(df, "x", [0.25]).collect()
    assert rows[0].quantile is None and rows[0].n == 0


def test_approx_quantiles_rank_error_is_bounded(spark):
    n = 20000
    df = spark.range(n).select((F.col("id") * 7 % n).cast("double").alias("x"))
    q1, q3 = approx_quantiles(df, "x", [0.25, 0.75], 10000)
    assert abs(q1 - 0.25 * n) <= 0.001 * n
    assert abs(q3 - 0.75 * n) <= 0.001 * n


def test_quantiles_of_many_groups_match_sorting(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "DRIVER_GROUPS", 3)
    rng = np.random.default_rng(8)
    sizes = {"hot": 4000, None: 60, "a": 1, "b": 2, "same": 50, "wide": 30, "": 17}
    values = {g: np.round(rng.lognormal(3, 1, n), 1).tolist() for g, n in sizes.items()}
    values["same"] = [4.5] * 50
    values["wide"] = [(-1) ** i * 1.5e308 / (i + 1) for i in range(30)]
    df = spark.createDataFrame([(g, x) for g, xs in values.items() for x in [*xs, None]] + [("none", None)], "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    found = exact_quantiles(df, "x", probs, by=["g"], buckets=8, leaf_size=10).collect()
    assert {(r.g, r.prob): r.n for r in found} == {(g, p): sizes[g] for g in sizes for p in probs}
    for r in found:
        if r.g != "wide" or r.prob in (0.0, 1.0):
            assert r.quantile == pytest.approx(linear_quantile(values[r.g], r.prob), rel=1e-12)


def test_a_hundred_thousand_groups(spark):
    df = spark.range(300_000).select((F.col("id") % 100_000).alias("g"), (F.col("id") * 1.0).alias("x"))
    found = exact_quantiles(df, "x", [0.5], by=["g"])
    assert found.count() == 100_000
    assert found.where("n = 3 and quantile = g + 100000").count() == 100_000
