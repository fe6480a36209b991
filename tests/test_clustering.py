"""k-means, assignment, inertia and silhouette against brute force."""

import numpy as np
import pytest

from orderlens.operators import clustering as cl


def scaled_frame(spark, points):
    rows = [(f"c{i:04d}", float(x), float(y)) for i, (x, y) in enumerate(points)]
    return spark.createDataFrame(rows, "customer_id string, z_a double, z_b double")


def brute_silhouette(x, labels):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    scores = []
    for i in range(n):
        own = labels == labels[i]
        if own.sum() <= 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        scores.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(scores))


def test_two_pairs_inertia_and_silhouette(spark):
    df = scaled_frame(spark, [(0, 0), (1, 0), (4, 0), (5, 0)])
    assigned = cl.assign_clusters(df, [[0.5, 0.0], [4.5, 0.0]])
    total = [r for r in cl.cluster_inertia(assigned).collect() if r.cluster == -1][0]
    assert total.inertia == pytest.approx(1.0)
    sil = cl.silhouette(assigned, anchors=None).first()
    assert sil.silhouette == pytest.approx(0.746032, abs=1e-6)


def test_silhouette_exact_and_sampled_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal(c, 0.8, size=(40, 2)) for c in [(0, 0), (3, 1), (1, 4)]])
    df = scaled_frame(spark, pts)
    centres = [[0, 0], [3, 1], [1, 4]]
    assigned = cl.assign_clusters(df, centres)
    labels = np.array([r.cluster for r in assigned.orderBy("customer_id").collect()])
    expected = brute_silhouette(pts, labels)
    monkeypatch.setattr(cl, "BLOCK_CUSTOMERS", 17)
    exact = cl.silhouette(assigned, anchors=None).first()
    assert exact.silhouette == pytest.approx(expected, rel=1e-9)
    sampled = cl.silhouette(assigned, anchors=50).first()
    assert sampled.anchors == 50 and abs(sampled.silhouette - expected) < 0.1


def test_silhouette_covers_more_than_two_thousand_customers(spark):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(c, 1.0, size=(1100, 2)) for c in [(0, 0), (4, 1)]])
    assigned = cl.assign_clusters(scaled_frame(spark, pts), [[0, 0], [4, 1]])
    labels = np.array([r.cluster for r in assigned.orderBy("customer_id").collect()])
    found = cl.silhouette(assigned).first()
    assert found.customers == found.anchors == 2200
    assert found.silhouette == pytest.approx(brute_silhouette(pts, labels), rel=1e-9)


def test_fewer_distinct_customers_than_clusters(spark):
    df = scaled_frame(spark, [(0, 0), (0, 0), (1, 0), (5, 5)])
    fit = cl.fit_kmeans(df, k=8, restarts=2)
    assert sorted(map(tuple, fit.centroids)) == [(0, 0), (1, 0), (5, 5)] and fit.inertia == pytest.approx(0)
    assert cl.silhouette(cl.assign_clusters(df, [[0, 0]]), anchors=3).first().asDict() == {"silhouette": None, "anchors": 3, "customers": 4, "clusters": 1}


def test_sweep_recovers_three_separated_groups(spark):
    rng = np.random.default_rng(11)
    pts = np.vstack([np.array(c) + rng.uniform(-0.1, 0.1, size=(10, 2)) for c in [(0, 0), (10, 0), (0, 10)]])
    df = scaled_frame(spark, pts)
    sweep, fits = cl.cluster_sweep(df, max_clusters=6, restarts=3)
    assert cl.choose_k(sweep).first().k == 3
    assert sorted(round(c[0]) + 10 * round(c[1]) for c in fits[3].centroids) == [0, 10, 100]


def test_fit_kmeans_laws(spark):
    rng = np.random.default_rng(5)
    pts = rng.normal(size=(300, 2)) * [1.0, 3.0]
    df = scaled_frame(spark, pts)
    fit = cl.fit_kmeans(df, k=4, restarts=4)
    assigned = cl.assign_clusters(df, fit.centroids)
    labels = np.array([r.cluster for r in assigned.orderBy("customer_id").collect()])
    for c, centre in enumerate(fit.centroids):
        members = pts[labels == c]
        assert len(members) >= 1
        assert np.allclose(members.mean(axis=0), centre, rtol=1e-6, atol=1e-9)
    inertia = sum(((pts[labels == c] - np.array(fit.centroids[c])) ** 2).sum() for c in range(4))
    assert fit.inertia == pytest.approx(inertia, rel=1e-9)
    single = cl.fit_kmeans(df, k=4, restarts=1)
    assert fit.inertia <= single.inertia * (1 + 1e-9)


def test_standardize_uses_population_std(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 1.0), ("c", 4.0), ("d", 5.0)], "customer_id string, recency double")
    out = {r.customer_id: r.z_recency for r in cl.standardize(df, ["recency"]).collect()}
    assert out["a"] == pytest.approx(-2.5 / 2.0615528, rel=1e-6)
    const = spark.createDataFrame([("a", 3.0), ("b", 3.0)], "customer_id string, recency double")
    assert {r.z_recency for r in cl.standardize(const, ["recency"]).collect()} == {0.0}


def test_sweep_with_an_allowed_error_stays_within_it(spark, monkeypatch):
    rng = np.random.default_rng(9)
    df = scaled_frame(spark, np.vstack([rng.normal(c, 0.5, size=(500, 2)) for c in [(0, 0), (4, 1), (1, 5)]])).cache()
    monkeypatch.setattr(cl, "BLOCK_CUSTOMERS", 100)
    error = 0.15
    assert cl.anchors_for(0.02) == 26_492 and cl.anchors_for(error) < 500
    exact, estimated = (
        {r.k: r.silhouette for r in cl.cluster_sweep(df, max_clusters=4, restarts=2, max_error=e)[0].collect()} for e in (None, error)
    )
    assert set(exact) == {2, 3, 4} and exact != estimated
    assert all(abs(exact[k] - estimated[k]) <= error for k in exact)
    assert max(estimated, key=estimated.get) == 3


def test_more_starts_share_the_same_scans(spark):
    df = scaled_frame(spark, np.random.default_rng(2).normal(size=(300, 2))).cache()

    def jobs():
        spark.range(1).count()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))

    before = jobs()
    fits = cl.fit_many(df, [3, 4], restarts=8)
    assert set(fits) == {3, 4} and jobs() - before < 120


def test_fits_settle_in_few_scans(spark, monkeypatch):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(3000, 5))
    zc = cl.z_names()
    scaled = spark.createDataFrame([(f"C{i}", *map(float, p)) for i, p in enumerate(points)], ["customer_id", *zc])
    monkeypatch.setattr(cl, "BORDER_CUSTOMERS", 1500)
    scans, step = [], cl._step
    monkeypatch.setattr(cl, "_step", lambda *args: scans.append(1) or step(*args))
    fit = cl.fit_kmeans(scaled, k=6, restarts=2)
    assert len(scans) <= 20
    # The result is a fixed point of plain steps over all customers.
    centres = np.array(fit.centroids)
    label = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose([points[label == c].mean(axis=0) for c in range(6)], centres, atol=1e-9)
    assert fit.inertia == pytest.approx(((points - centres[label]) ** 2).sum())
