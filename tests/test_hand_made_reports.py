"""Regional, product and segment reports and the advice, against figures worked out by hand."""

import datetime as dt

import pytest

from orderlens.operators import portfolio, segments

LINES = ("order_id string, customer_id string, order_date timestamp_ntz, region string, state string, category string, "
         "sub_category string, sales double, profit double, quantity double, discount double, profit_margin double, "
         "order_year int, order_month int")


@pytest.fixture(scope="module")
def lines(spark):
    january, march = dt.datetime(2022, 1, 5), dt.datetime(2022, 3, 5)
    return spark.createDataFrame([
        ("o1", "c1", january, "East", "X", "A", "s", 10.0, 2.0, 1.0, 0.0, 4.0, 2022, 1),
        ("o2", "c1", january, "East", "X", "A", "s", 20.0, 3.0, 1.0, 0.0, 6.0, 2022, 1),
        ("o2", "c2", january, "East", "X", "A", "s", None, 1.0, 1.0, 0.0, None, 2022, 1),
        ("o3", "c3", march, "West", "Y", "B", "t", 50.0, 5.0, 1.0, 0.0, 10.0, 2022, 3),
        ("o4", "c3", march, None, "Y", "B", "t", 40.0, 4.0, 1.0, 0.0, 10.0, 2022, 3),
    ], LINES)


@pytest.fixture(scope="module")
def customers(spark):
    rows = [(f"c{i}", "East", "At Risk", 0, v, 10.0 * i) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 100.0])]
    rows += [("d1", "West", "at risk", 1, 10.0, None), ("d2", "West", None, 1, 7.0, 5.0)]
    return spark.createDataFrame(
        rows, "customer_id string, region string, segment_name string, cluster int, recency double, customer_value_score double"
    )


def test_product_performance_weighs_shares_of_the_largest(spark):
    metrics = spark.createDataFrame(
        [("B", "t", 50.0, 10.0, 10.0, 2), ("A", "s", 100.0, 10.0, 20.0, 4)],
        "category string, sub_category string, total_sales double, total_profit double, avg_profit_margin double, order_count long",
    )
    found = portfolio.product_performance(metrics, (0.4, 0.3, 0.2, 0.1)).collect()
    assert {r.category: (r["rank"], round(r.performance_score, 9)) for r in found} == {"A": (1, 100.0), "B": (2, 65.0)}


def test_box_statistics_mark_outliers(customers):
    found = {r.segment_name: r for r in segments.segment_box_stats(customers, ["recency"]).collect()}
    box = found["At Risk"]
    assert (box.n, box.q1, box.median, box.q3) == (5, 2.0, 3.0, 4.0)
    assert (box.low_whisker, box.high_whisker, box.outliers) == (1.0, 4.0, 1)
    assert (found["at risk"].median, found["at risk"].outliers) == (10.0, 0) and len(found) == 2


def test_segment_counts_keep_names_that_differ_in_case(customers):
    grid = {(r.region, r.segment_name): r.customers for r in segments.region_segment_crosstab(customers).collect()}
    assert grid == {("East", "At Risk"): 5, ("East", "at risk"): 0, ("West", "At Risk"): 0, ("West", "at risk"): 1}
    shares = [(r.segment_name, r.customers, r["rank"], r.segments) for r in segments.segment_distribution(customers).orderBy("rank").collect()]
    assert shares == [("At Risk", 5, 1, 2), ("at risk", 1, 2, 2)]


def test_heatmap_and_value_bins(customers):
    heat = {r.segment_name: (r["mean"], r.scaled) for r in segments.segment_heatmap(customers, ["recency"]).collect()}
    assert heat == {"At Risk": (22.0, 1.0), "at risk": (10.0, 0.0)}
    bins = segments.value_score_histogram(customers, bins=2).orderBy("bin").collect()
    assert [(r.segment_name, r.bin_start, r.bin_end, r.customers) for r in bins] == [("At Risk", 0.0, 20.0, 2), ("At Risk", 20.0, 40.0, 3)]
