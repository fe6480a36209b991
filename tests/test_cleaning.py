"""Cleaning steps on a small dirty table (made-up order lines)."""

import datetime as dt

import pytest
from orderlens.operators import cleaning, customers
from orderlens.plans import context
from orderlens.sources import RAW_ORDER_LINE_SCHEMA, cleaned
from pyspark.sql import DataFrameWriter

COLS = ["order_id", "order_date", "customer_id", "segment", "region", "state", "category",
        "sub_category", "sales", "quantity", "discount", "profit"]
# Made-up landed lines: a blank region, an exact re-delivery, bad numbers, a
# junk date, a missing customer, a missing profit and one huge sale.
DIRTY = [
    ("O1", "2022-01-05", "C1", "Consumer", "", "Ohio", "Tech", "Phones", "100", "1", "0", "10"),
    ("O1", "2022-01-05", "C1", "Consumer", "", "Ohio", "Tech", "Phones", "100", "1", "0", "10"),
    ("O1", "2022-01-05", "C1", "Consumer", "East", "Ohio", "Furniture", "Chairs", "120", "2", "0.2", "12"),
    ("O2", "2022-03-10", "C2", "Corporate", "West", "Utah", "Office", "Paper", "80", "x", "0", "8"),
    ("O3", "junk", "C2", "Corporate", "East", "Ohio", "Office", "Paper", "90", "3", "0.6", "9"),
    ("O4", "2023-01-20", "C3", "Consumer", "West", "Utah", "Tech", "Phones", "110", "1", "0.5", "11"),
    ("O5", "2023-01-31", "C3", "Consumer", "West", "Utah", "Tech", "Phones", "100", "1", "0", "10"),
    ("O6", "2023-02-01", "C4", "Consumer", "East", "Ohio", "Tech", "Phones", "130", "1", "0", "15"),
    ("O7", "2023-02-02", "C4", "Consumer", "East", "Ohio", "Tech", "Phones", "5000", "9", "0", "900"),
    ("O8", "2023-02-03", None, "Consumer", "East", "Ohio", "Tech", "Phones", "100", "1", "0", "10"),
    ("O9", "2023-02-04", "C5", "Consumer", "East", "Ohio", "Tech", "Phones", "100", "1", "0", None),
    ("O10", "2023-02-05", "C5", "Consumer", "East", "Ohio", "Tech", "Phones", "abc", "1", "0", "14"),
]


@pytest.fixture()
def raw(spark):
    rows = []
    for i, r in enumerate(DIRTY, start=1):
        rec = dict(zip(COLS, r))
        rows.append(tuple([i, dt.datetime(2023, 3, 1, 0, i)] + [rec.get(f.name) for f in RAW_ORDER_LINE_SCHEMA.fields[2:]]))
    return spark.createDataFrame(rows, RAW_ORDER_LINE_SCHEMA)


def test_stage_counts_and_chained_fences(spark, raw):
    result = cleaning.clean_lines(raw.repartition(3))
    try:
        assert result.stage_rows == [12, 10, 9, 7, 6]
        sales, profit = result.fences
        assert (sales.q1, sales.q3, sales.lower, sales.upper) == (97.5, 122.5, 60.0, 160.0)
        assert (profit.lower, profit.upper) == (6.5, 14.5)
        assert sorted(r.order_id for r in result.tx.select("order_id").collect()) == ["O1", "O1", "O2", "O3", "O4", "O5"]
    finally:
        result.release()


def test_customer_features_on_cleaned_fixture(spark, raw):
    result = cleaning.clean_lines(raw)
    try:
        feats = {r.customer_id: r for r in customers.customer_features(result.tx).collect()}
    finally:
        result.release()
    assert set(feats) == {"C1", "C2", "C3"}
    c1, c2, c3 = feats["C1"], feats["C2"], feats["C3"]
    assert (c1.frequency, c1.recency, c1.total_sales, c1.total_profit) == (2, 392, 220.0, 22.0)
    assert c1.customer_value_score == pytest.approx(97.2)
    assert (c1.region, c1.category) == ("East", "Furniture")
    assert (c2.frequency, c2.recency, c2.total_sales, c2.region) == (1, 328, 170.0, "West")
    assert c2.total_quantity == 3.0
    assert (c3.frequency, c3.recency, c3.total_sales) == (2, 1, 210.0)


def test_profit_margin_is_null_for_zero_sales(spark):
    df = spark.createDataFrame([(0.0, 5.0, dt.datetime(2022, 1, 1))], "sales double, profit double, order_date timestamp_ntz")
    row = cleaning.add_calendar_and_margin(df).first()
    assert row.profit_margin is None and row.order_year == 2022 and row.order_month == 1


def test_constant_column_fence_drops_everything_else(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (5.0,), (6.0,)], "sales double")
    fence = cleaning.iqr_fence(df, "sales")
    assert df.where(fence.keep()).count() == 4


def test_cleaning_does_not_depend_on_partitioning(spark, raw):
    a = cleaning.clean_lines(raw.coalesce(1))
    b = cleaning.clean_lines(raw.repartition(5, "order_id"))
    try:
        cols = ["row_id", "sales", "profit", "profit_margin", "order_date"]
        assert sorted(a.tx.select(cols).collect()) == sorted(b.tx.select(cols).collect())
    finally:
        a.release()
        b.release()


def test_dates_compare_parsed_when_collapsing_copies(spark):
    schema = "row_id long, ingested_at timestamp_ntz, order_date string, customer_id string"
    df = spark.createDataFrame(
        [(1, None, "1/5/2019", "A"), (2, None, "2019-01-05", "A"), (3, None, "2019-01-05", "a")], schema
    )
    out = cleaning.collapse_copies(cleaning.parse_dates(df)).orderBy("row_id").collect()
    assert [(r.row_id, r.copies) for r in out] == [(1, 2), (3, 1)]


def test_only_lines_that_may_have_a_copy_are_grouped(spark):
    # Equal in the telling column only, equal throughout, and alone.
    rows = [(1, "a", "x"), (2, "a", "y"), (5, "b", None), (4, "b", None), (6, None, "x")] + [(i, f"c{i}", "z") for i in range(10, 3000)]
    df = spark.createDataFrame(rows, "row_id long, order_id string, city string")
    marked = cleaning._maybe_repeated(df, ["order_id"])
    assert {r.row_id for r in marked.where("repeated").collect()} == {1, 2, 4, 5}
    kept = {r.row_id: r.copies for r in cleaning.collapse_copies(df, told_by=["order_id"]).collect()}
    assert kept == {1: 1, 2: 1, 4: 2, 6: 1, **dict.fromkeys(range(10, 3000), 1)}


def test_lines_of_many_years_are_stored_without_sorting_each_task(spark, scratch_dir, monkeypatch):
    limit, seen, save = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.save

    def watched(self, *args, **options):
        seen.append(spark.conf.get(limit, None))
        return save(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", watched)
    before = spark.conf.get(limit, None)
    years = spark.range(0, 100, 1, 1).selectExpr("id AS row_id", "CAST(1990 + id % 25 AS int) AS order_year")
    missing = [f for f in cleaned.CLEANED_SCHEMA.fields if f.name not in years.columns]
    lines = years.selectExpr("*", *[f"CAST(null AS {f.dataType.simpleString()}) AS {f.name}" for f in missing])
    cleaned.write_cleaned(lines, f"{scratch_dir}/lines")
    assert seen == [str(cleaned.OPEN_YEARS)] and spark.conf.get(limit, None) == before
    stored = cleaned.read_cleaned(spark, f"{scratch_dir}/lines").select("row_id", "order_year").collect()
    assert sorted(map(tuple, stored)) == [(i, 1990 + i % 25) for i in range(100)]


def test_parsing_runs_in_methods_that_the_jvm_compiles(spark, small_dir, monkeypatch):
    limit, seen, clean = "spark.sql.codegen.hugeMethodLimit", [], cleaning.clean_lines

    def watched(*args, **options):
        seen.append(spark.conf.get(limit))
        return clean(*args, **options)

    monkeypatch.setattr(cleaning, "clean_lines", watched)
    before = spark.conf.get(limit, None)
    assert context.run_cleaning(spark, small_dir).tx.count() > 0
    assert seen == ["8000"] and spark.conf.get(limit, None) == before
