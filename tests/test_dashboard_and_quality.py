"""Slice filters, dashboard tables, table quality and segment reports, against figures worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import quality, segments
from orderlens.sources import read_cleaned, read_segment_assignments, write_cleaned
from orderlens.sources.cleaned import CLEANED_SCHEMA

NAMES = [f.name for f in CLEANED_SCHEMA.fields]


@pytest.fixture(scope="module")
def tx(spark):
    rows = [
        # order, customer, date, region, category, sub-category, sales, profit, quantity, margin
        ("o1", "c1", dt.datetime(2021, 12, 31, 23), "East", "A", "s", 10.0, 1.0, 2.0, 10.0),
        ("o1", "c1", dt.datetime(2022, 1, 1), "East", "A", "t", 30.0, -3.0, None, -10.0),
        ("o2", "c2", dt.datetime(2022, 1, 31, 23), "West", "B", "s", 40.0, 8.0, 1.0, 20.0),
        ("o3", "c3", dt.datetime(2022, 2, 1), "west", "B", None, 20.0, 2.0, 4.0, 10.0),
        ("o4", "c4", None, None, None, "s", 100.0, 5.0, 1.0, 5.0),
    ]
    full = []
    for i, (order, customer, date, region, category, sub, sales, profit, quantity, margin) in enumerate(rows):
        line = dict.fromkeys(NAMES)
        line |= {"row_id": 10 - i, "order_id": order, "customer_id": customer, "order_date": date, "region": region, "category": category}
        line |= {"sub_category": sub, "sales": sales, "profit": profit, "quantity": quantity, "discount": 0.1, "profit_margin": margin}
        line |= {"order_year": date and date.year, "order_month": date and date.month}
        full.append(tuple(line[n] for n in NAMES))
    return spark.createDataFrame(full, CLEANED_SCHEMA).cache()


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame([("c1", 0, "Lost"), ("c2", 1, "New"), ("c3", 1, None), ("zz", 2, "lost")], "customer_id string, cluster int, segment_name string")


def orders(df):
    return sorted((r.order_id, r.sales) for r in df.collect())


def test_column_profile_and_missing_values(spark):
    df = spark.createDataFrame([("a", 1), ("N/A", None), (" ", 3), (None, 4)], "name string, n int")
    assert [tuple(r) for r in quality.profile_columns(df).collect()] == [(1, "name", "string", 3, 4, 2), (2, "n", "int", 3, 4, 2)]
    missing = {r.column_name: (r.nulls, r.missing) for r in quality.null_counts(df).collect()}
    assert missing["n"] == (1, 1) and missing["name"][0] == 1 and missing["name"][1] >= 2
    assert missing["__total__"] == (2, missing["name"][1] + 1)


def test_numeric_statistics_and_preview(tx):
    stats = {r.column_name: r for r in quality.describe_numeric(tx, ("sales", "quantity")).collect()}
    sales, quantity = stats["sales"], stats["quantity"]
    assert (sales["count"], sales["mean"], sales["min"], sales.p25, sales.p50, sales.p75, sales["max"]) == (5, 40.0, 10.0, 20.0, 30.0, 40.0, 100.0)
    assert sales.std == pytest.approx((5000 / 4) ** 0.5)
    assert (quantity["count"], quantity.p50, quantity.p75) == (4, 1.5, 2.5)
    assert [r.row_id for r in quality.preview(tx, 2, ["row_id"]).collect()] == [6, 7]


def test_reports_on_labelled_customers(spark):
    measures = ["recency", "frequency", "monetary", "avg_profit_margin", "customer_value_score", "total_sales", "total_profit"]
    rows = [("a", 0, "X", *[1.0] * 7), ("b", 0, "X", *[2.0] * 7), ("c", 1, "Y", *[10.0] * 7), ("d", 1, None, *[20.0] * 7)]
    seg = spark.createDataFrame(rows, f"customer_id string, cluster int, segment_name string, {', '.join(f'{m} double' for m in measures)}")
    profiles = {r.cluster: r for r in segments.cluster_profiles(seg).collect()}
    assert [profiles[0][m] for m in measures] == [1.5] * 7 and (profiles[1]["size"], profiles[1].pct, profiles[1].recency) == (2, 50.0, 15.0)
    summary = {r.segment_name: r for r in segments.segment_summary(seg).collect()}
    assert set(summary) == {"X", "Y"}
    assert (summary["X"].customer_count, summary["X"].avg_monetary, summary["X"].sum_total_sales) == (2, 1.5, 3.0)
    assert [tuple(r) for r in segments.segment_avg_sales(seg).orderBy("rank").collect()] == [("Y", 10.0, 1), ("X", 1.5, 2)]
    assert ("d", 20.0, 20.0, 20.0, 1, None) in {tuple(r) for r in segments.rfm_points(seg).collect()}
    names = segments.name_segments(segments.cluster_profiles(seg), lambda v, r, q: [(v > q["v50"], "Big")], "Small")
    labelled = segments.label_customers(seg.drop("cluster", "segment_name"), seg, names)
    assert {r.customer_id: r.segment_name for r in labelled.collect()} == {"a": "Small", "b": "Small", "c": "Big", "d": "Big"}


def test_stored_lines_are_read_by_date_and_never_guessed(spark, tx, scratch_dir):
    for kind in ("parquet", "csv"):
        write_cleaned(tx.where(F.col("order_date").isNotNull()), f"{scratch_dir}/{kind}", kind)
        found = read_cleaned(spark, f"{scratch_dir}/{kind}", kind, dt.date(2022, 1, 1), dt.date(2022, 1, 31))
        assert orders(found) == [("o1", 30.0), ("o2", 40.0)]
    spark.createDataFrame([("not a number", 2022)], "row_id string, order_year int").write.partitionBy("order_year").option("header", True).csv(f"{scratch_dir}/bad")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        read_cleaned(spark, f"{scratch_dir}/bad", "csv").collect()
    assert read_segment_assignments(spark, f"{scratch_dir}/absent.parquet") is None
