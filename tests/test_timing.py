"""Order timing, CSV exports, large values and newly landed lines on made-up rows."""

import datetime as dt

import pytest

from orderlens.functions.numeric import exact_avg, exact_sum, round2_sum
from orderlens.operators import segments, timing
from orderlens.plans import context
from orderlens.sources.exports import read_exports
from pyspark.sql import functions as F


def day(text):
    return dt.datetime.fromisoformat(text)


def test_ship_delay_counts_every_line_once(spark):
    rows = [("Ground", "East", day("2022-01-01 23:00"), day("2022-01-02")), ("Ground", "East", day("2022-01-01"), day("2022-01-05")),
            ("Ground", "East", day("2022-01-03"), day("2022-01-02")), ("Ground", "East", None, day("2022-01-02")),
            ("Ground", "east", day("2022-01-03"), None), (None, "East", day("2022-01-03"), None)]
    tx = spark.createDataFrame(rows, "ship_mode string, region string, order_date timestamp_ntz, ship_date timestamp_ntz")
    assert sorted(map(tuple, timing.ship_delay_by_mode(tx).collect())) == [
        ("Ground", "East", 2, 2.5, 2.5, 4, 1, 1), ("Ground", "east", 0, None, None, None, 0, 1)]


def test_late_landing_and_retention(spark):
    rows = [(1, "a", day("2020-05-01"), 30.0), (2, "a", day("2021-05-01"), 10.0), (3, "b", day("2020-05-02"), 10.0), (4, "c", day("2021-01-01"), 0.0), (5, "c", None, 9.0)]
    tx = spark.createDataFrame(rows, "row_id long, customer_id string, order_date timestamp_ntz, sales double").withColumns(
        {"profit": F.lit(1.0), "order_year": F.year("order_date"), "order_month": F.month("order_date")})
    landed = spark.createDataFrame([(1, day("2020-05-01")), (3, day("2020-06-01")), (2, day("2021-04-01")), (4, day("2021-04-01"))], "row_id long, ingested_at timestamp_ntz")
    found = {(r.order_year, r.order_month, r.band): (r.lines, r.pct_of_month_sales) for r in timing.late_landing_report(tx, landed).collect()}
    assert found == {(2020, 5, "0-6"): (1, 75.0), (2020, 5, "30-89"): (1, 25.0), (2021, 5, "<0"): (1, 100.0), (2021, 1, "90+"): (1, None)}
    lookup = spark.createDataFrame([("a", "X"), ("b", "X"), ("c", "X"), ("d", "Y")], "customer_id string, segment_name string")
    assert sorted(map(tuple, timing.segment_retention_by_cohort(tx, lookup).collect())) == [("X", 2020, 2, 1, 50.0), ("X", 2021, 1, None, None)]
    assert {(r.order_year, r.order_month, r.customers) for r in timing.approx_monthly_customers(tx.withColumn("order_id", F.lit("o"))).collect()} == {
        (2020, 5, 2), (2021, 5, 1), (2021, 1, 1)}


def test_exports_are_read_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Profit,Sub-Category,Customer ID,Sales,Note\n1,"x, ""y""\nz", c1 ,N/A,q\n')
    (tmp_path / "b.csv").write_text("Sales,Profit,Customer ID,Row ID\n5,,c\\2,7\n")
    rows = {r.customer_id: r for r in read_exports(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]).collect()}
    assert (rows[" c1 "].profit, rows[" c1 "].sub_category, rows[" c1 "].sales, rows[" c1 "].row_id) == ("1", 'x, "y"\nz', None, None)
    assert (rows["c\\2"].sales, rows["c\\2"].profit, rows["c\\2"].row_id, rows["c\\2"].ship_date) == ("5", None, 7, None)
    (tmp_path / "c.csv").write_text("Sales,Profit\n5,1\n")
    with pytest.raises(ValueError, match="customer_id"):
        read_exports(spark, [str(tmp_path / "c.csv")])


def test_sums_of_very_large_and_small_values(spark):
    df = spark.createDataFrame([(1e30, 1e-30, 0.1), (1.0, 2.0, 0.2), (None, None, None)], "a double, b double, c double")
    row = df.agg(exact_sum(F.col("a")), round2_sum(exact_sum(F.col("a"))), exact_sum(F.col("b")), exact_avg(F.col("c"))).first()
    assert list(row) == [1e30, 1e30, 2.0, pytest.approx(0.15)]


def test_crosstab_keeps_names_that_differ_in_case(spark):
    rows = [("East", "At Risk"), ("East", "at risk"), ("East", "at risk"), ("West", "At Risk"), (None, "Lost"), ("West", None)]
    found = {(r.region, r.segment_name): r.customers for r in segments.region_segment_crosstab(spark.createDataFrame(rows, "region string, segment_name string")).collect()}
    assert found == {("East", "At Risk"): 1, ("East", "at risk"): 2, ("West", "At Risk"): 1, ("West", "at risk"): 0, ("East", "Lost"): 0, ("West", "Lost"): 0}


def test_newly_landed_lines_appear_in_the_next_call(spark, small_dir, scratch_dir):
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    lines.where("row_id % 2 = 0").write.parquet(f"{scratch_dir}/order_lines.parquet")
    before = context.tx(spark, scratch_dir).count()
    lines.where("row_id % 2 = 1").write.mode("append").parquet(f"{scratch_dir}/order_lines.parquet")
    assert context.tx(spark, scratch_dir).count() > before
