"""Customer history, rank scores, migration between segments, baskets and stored segment models, on small made-up rows."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderlens.operators import baskets, loyalty, segment_model
from orderlens.operators.portfolio import product_metrics
from orderlens.operators.quantiles import order_statistics


def test_history_carries_customers_into_quarters_without_their_orders(spark):
    day = lambda y, m, d: dt.datetime(y, m, d, 23, 59)
    lines = [
        ("a", day(2020, 1, 2), 10.005, 1.0), ("a", day(2020, 3, 31), 5.0, -2.0), ("a", day(2021, 4, 1), 1e16, 0.0),
        ("b", day(2020, 12, 31), 7.0, 3.0), ("b", None, 99.0, 9.0), (None, day(2020, 8, 1), 1.0, 1.0),
    ]
    found = loyalty.customer_history(spark.createDataFrame(lines, "customer_id string, order_date timestamp_ntz, sales double, profit double"))
    rows = sorted((str(r.quarter_end), r.customer_id, r.recency, r.frequency, r.monetary, r.total_profit) for r in found.collect())
    assert rows == [
        ("2020-03-31", "a", 1, 2, 15.0, -1.0),
        ("2020-12-31", "a", 276, 2, 15.0, -1.0),
        ("2020-12-31", "b", 1, 1, 7.0, 3.0),
        ("2021-06-30", "a", 91, 3, 1e16 + 15.005, -1.0),
        ("2021-06-30", "b", 182, 1, 7.0, 3.0),
    ]
    score = found.where("customer_id = 'b'").first().customer_value_score
    assert score == pytest.approx(0.4 * 7 + 0.4 * 3 + 0.2)
    assert loyalty.customer_history(spark.createDataFrame([], "customer_id string, order_date timestamp_ntz, sales double, profit double")).count() == 0


def test_rfm_scores_count_the_customers_that_are_worse(spark):
    draw = random.Random(5)
    pick = lambda top: draw.choice([None, *range(top)])
    rows = [(f"c{i}", pick(9), pick(40), None if i % 9 == 0 else draw.random() * 100) for i in range(213)]
    found = loyalty.rfm_scores(spark.createDataFrame(rows, "customer_id string, recency long, frequency long, monetary double")).collect()

    def score(column, row, worse):
        values = [r[column] for r in rows if r[column] is not None]
        return None if row[column] is None else 1 + 5 * sum(worse(v, row[column]) for v in values) // len(values)

    expected = {}
    for row in rows:
        digits = [score(1, row, lambda v, x: v > x), score(2, row, lambda v, x: v < x), score(3, row, lambda v, x: v < x)]
        expected[row[0]] = (*digits, None if None in digits else "".join(map(str, digits)))
    assert {r.customer_id: (r.r_score, r.f_score, r.m_score, r.rfm_cell) for r in found} == expected


def test_rfm_scores_of_missing_values_are_null(spark):
    kind = "customer_id string, recency long, frequency long, monetary double"
    assert tuple(loyalty.rfm_scores(spark.createDataFrame([("a", None, 3, 1.0)], kind)).first()) == ("a", None, 3, 1.0, None, 1, 1, None)
    assert loyalty.rfm_scores(spark.createDataFrame([], kind)).count() == 0


def test_order_statistics_reach_every_rank(spark):
    values = [float(i * 7919 % 10007 // 3) for i in range(10007)]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
    ranks = [0, 1, 4999, 10006]
    assert order_statistics(df, "v", ranks) == [sorted(values)[r] for r in ranks]
    with pytest.raises(IndexError):
        order_statistics(df, "v", [10007])


def test_migration_adds_up_to_the_customers_of_both_labellings(spark):
    before = spark.createDataFrame([("a", "X"), ("b", "X"), ("c", None), ("d", "Y")], "customer_id string, segment_name string")
    now = spark.createDataFrame([("a", "X", 5.0), ("b", "Y", 1.5), ("c", "Y", None), ("e", "Y", 2.0), ("f", None, 4.0)], "customer_id string, segment_name string, monetary double")
    moves = {(r.previous_segment, r.current_segment): (r.customers, round(r.pct_of_previous, 6), r.total_sales) for r in loyalty.segment_migration(before, now).collect()}
    third = round(100 / 3, 6)
    assert moves == {("X", "X"): (1, 50.0, 5.0), ("X", "Y"): (1, 50.0, 1.5), ("Y", None): (1, 100.0, 0.0), (None, "Y"): (2, round(200 / 3, 6), 2.0), (None, None): (1, third, 4.0)}


def test_pairs_of_large_orders_are_complete(spark):
    draw = random.Random(2)
    orders = {f"o{i}": draw.sample([f"p{j}" for j in range(30)], draw.choice([1, 2, 3, 25])) for i in range(60)}
    lines = [(order, product) for order, products in orders.items() for product in products * 2] + [(None, "p1"), ("o1", None)]
    tx = spark.createDataFrame(lines, "order_id string, product_id string")
    together = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    for size in (4, 200):
        found = baskets.product_pairs(baskets.order_products(tx), chunk_products=size).collect()
        assert {(r.product_a, r.product_b): r.orders_together for r in found} == together
    single = Counter(product for products in orders.values() for product in products)
    for r in baskets.bought_together(tx).collect():
        assert (r.orders_a, r.orders_b) == (single[r.product_a], single[r.product_b])
        assert r.lift == pytest.approx(r.orders_together * 60 / (r.orders_a * r.orders_b))


FEATURES = "customer_id string, recency long, frequency long, monetary double, avg_profit_margin double, customer_value_score double, total_sales double, total_profit double"


def customers(spark, shift=0.0):
    rows = []
    for i in range(90):
        group = i % 3
        money = 1000.0 * group + i % 7 + shift
        rows.append((f"c{i:03}", 10 * group + 1, 5 + group, money, None if i % 10 == 0 else 12.0, money * 0.4, money, 1.0))
    return spark.createDataFrame(rows, FEATURES)


def test_stored_segment_model_labels_later_customers_alike(spark, scratch_dir):
    model = segment_model.fit_segments(customers(spark), k=3, restarts=3)
    segment_model.save_model(spark, model, f"{scratch_dir}/model")
    stored = segment_model.load_model(spark, f"{scratch_dir}/model")
    assert stored == model
    early = segment_model.label(customers(spark), stored).collect()
    later = segment_model.label(customers(spark, shift=30.0), stored).collect()
    assert {r.customer_id: (r.cluster, r.segment_name, r.center) for r in early} == {r.customer_id: (r.cluster, r.segment_name, r.center) for r in later}
    points = {r["customer_id"]: list(r)[1:] for r in segment_model.scaled(customers(spark), stored).collect()}
    for cluster, center in enumerate(stored.centers):
        own = [points[r.customer_id] for r in early if r.cluster == cluster]
        assert [sum(x) / len(own) for x in zip(*own)] == pytest.approx(center, abs=1e-6)


def test_segment_model_needs_customers(spark):
    with pytest.raises(ValueError, match="no customers"):
        segment_model.fit_segments(customers(spark).limit(0))


def test_product_metrics_of_the_caller_change_no_other_column(spark):
    lines = spark.createDataFrame(
        [("A", "s", 10.0, -1.0, 2.0, 0.1, 5.0), ("A", "s", 5.0, 1.0, None, 0.1, 5.0), ("B", "t", 1.0, 1.0, 0.0, None, None), (None, "t", 1.0, 1.0, 1.0, 0.0, 0.0)],
        "category string, sub_category string, sales double, profit double, quantity double, discount double, profit_margin double",
    )
    plain = product_metrics(lines)
    more = product_metrics(lines, {"largest": F.max("sales"), "lines": F.count("*")})
    assert sorted(more.drop("largest", "lines").collect()) == sorted(plain.collect())
    assert {(r.category, r.largest, r.lines) for r in more.collect()} == {("A", 10.0, 2), ("B", 1.0, 1)}
    with pytest.raises(ValueError, match="total_sales"):
        product_metrics(lines, {"total_sales": F.sum("sales")})
