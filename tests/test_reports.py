"""Segment naming, growth-share matrix, bins, leaders and slices on made-up rows."""

import datetime as dt

import pytest

from orderlens.operators import distributions, portfolio, segments

TX = ("row_id long, order_id string, customer_id string, order_date timestamp_ntz, region string, "
      "category string, sub_category string, sales double, profit double, discount double, "
      "profit_margin double, quantity double, order_year int, order_month int")


def tx_frame(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = r.get("date", dt.datetime(2022, 1, 1))
        full.append((i, r.get("order", f"o{i}"), r.get("customer", "c1"), d, r.get("region", "East"),
                     r.get("category", "A"), r.get("sub", "s"), r.get("sales", 1.0), r.get("profit", 0.0),
                     r.get("discount", 0.0), r.get("margin"), r.get("quantity", 1.0),
                     d.year if d else None, d.month if d else None))
    return spark.createDataFrame(full, TX)


def test_name_segments_rules(spark):
    prof = spark.createDataFrame(
        [(0, 80.0, 10.0), (1, 70.0, 60.0), (2, 60.0, 30.0), (3, 50.0, 50.0), (4, 40.0, 80.0), (5, 30.0, 20.0),
         (6, 20.0, 70.0), (7, 10.0, 40.0)],
        "cluster int, customer_value_score double, recency double",
    )
    names = dict(segments.name_segments(prof).collect())
    assert names == {0: "Champions", 1: "Loyal Customers", 2: "Potential Loyalists", 3: "At Risk",
                     4: "Lost Customers", 5: "New Customers", 6: "Lost Customers", 7: "New Customers"}


def test_growth_share_matrix(spark):
    rows = []
    for cat, by_year in {"A": {2020: 100, 2022: 300}, "B": {2020: 200, 2022: 100}, "C": {2020: 20, 2022: 80},
                         "D": {2022: 50}, "E": {2021: 150}}.items():
        for y, s in by_year.items():
            rows.append({"category": cat, "sales": float(s), "date": dt.datetime(y, 6, 1)})
    out = {r.category: r for r in portfolio.portfolio_matrix(tx_frame(spark, rows)).collect()}
    assert out["A"].market_share == pytest.approx(40.0) and out["A"].growth_rate == pytest.approx(200.0)
    assert {k: v.portfolio_category for k, v in out.items()} == {
        "A": "Stars", "B": "Cash Cows", "C": "Question Marks", "D": "Dogs", "E": "Dogs"}
    assert out["D"].growth_rate == 0.0 and out["E"].growth_rate is None


def test_discount_bands_and_margin_bins(spark):
    rows = [{"discount": d, "margin": m} for d, m in [(0.0, 1.0), (0.2, 2.0), (0.5, 3.0), (1.0, 4.0)]]
    tx = tx_frame(spark, rows)
    bands = {r.band: r for r in distributions.discount_impact(tx).collect()}
    assert [bands[b].lines for b in range(5)] == [2, 0, 1, 0, 1]
    assert bands[1].avg_profit_margin is None and bands[0].avg_profit_margin == pytest.approx(1.5)
    on_edge = distributions.discount_impact(tx_frame(spark, [{"discount": d} for d in (0.0, 0.45, 0.75)])).collect()
    assert [r.lines for r in on_edge] == [1, 0, 1, 0, 1] and on_edge[2].band_end == 0.45
    hist_rows = [{"margin": m} for m in (0.0, 0.2, 0.5, 1.0)]
    hist = distributions.margin_histogram(tx_frame(spark, hist_rows), bins=5).collect()
    assert [r.lines for r in hist] == [1, 1, 1, 0, 1]


def test_monthly_growth_uses_previous_present_month(spark):
    rows = [{"profit": p, "sales": 1.0, "date": dt.datetime(2022, m, 1)} for m, p in [(1, 100.0), (2, -50.0), (4, 25.0)]]
    trend = portfolio.monthly_trends(portfolio.monthly_totals(tx_frame(spark, rows))).collect()
    assert [r.profit_growth for r in trend] == [None, pytest.approx(-150.0), pytest.approx(-150.0)]
