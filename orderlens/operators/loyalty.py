"""Customers over time, scored by rank, and moving between segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import joined_sum, round2_sum, safe_div, sum_parts
from orderlens.operators.common import not_null
from orderlens.operators.customers import value_score
from orderlens.operators.portfolio import total
from orderlens.operators.quantiles import order_statistics

SCORES = 5


def customer_history(tx: DataFrame) -> DataFrame:
    """Recency, frequency, monetary, profit and value score of every customer at the end of each quarter.

    The lines are read once: each customer's totals per quarter become running
    totals, which then stand for the quarters without orders that follow.
    Quarters in which nobody ordered have no rows, nor do customers before
    their first order.  Lines without a date or customer do not count.
    """
    lines = tx.where(not_null("order_date", "customer_id"))
    number = (F.year("order_date") * 4 + F.quarter("order_date") - 1).alias("quarter")
    parts = {f"{c}_{i}": part for c in ("sales", "profit") for i, part in enumerate(sum_parts(F.col(c)))}
    active = lines.groupBy("customer_id", number).agg(
        F.count("*").alias("lines"), F.max("order_date").alias("latest"), *[part.alias(name) for name, part in parts.items()]
    )
    # A customer has one row per quarter here, however many lines it ordered.
    by_quarter = Window.partitionBy("customer_id").orderBy("quarter")
    running = active.select(
        "customer_id",
        "quarter",
        F.lead("quarter").over(by_quarter).alias("next"),
        F.sum("lines").over(by_quarter).alias("frequency"),
        F.max("latest").over(by_quarter).alias("latest"),
        *[F.sum(name).over(by_quarter).alias(name) for name in parts],
    )
    last = lines.agg(F.max(number)).first()[0]
    until = F.coalesce(F.col("next") - 1, F.lit(last).cast("int"))
    # The calendar bounds the number of quarters, so their table is small.
    quarters = lines.select(number).distinct()
    carried = running.withColumn("quarter", F.explode(F.sequence("quarter", until))).join(F.broadcast(quarters), "quarter")
    year, month = F.floor(F.col("quarter") / 4).cast("int"), F.col("quarter") % 4 * 3 + 3
    money = lambda c: round2_sum(F.coalesce(joined_sum(F.col(f"{c}_0"), F.col(f"{c}_1")), F.lit(0.0)))
    ends = carried.withColumns(
        {"quarter_end": F.last_day(F.make_date(year, month, F.lit(1))), "total_sales": money("sales"), "total_profit": money("profit")}
    )
    return ends.select(
        "quarter_end",
        "customer_id",
        (F.date_diff("quarter_end", F.col("latest").cast("date")) + 1).cast("long").alias("recency"),
        "frequency",
        F.col("total_sales").alias("monetary"),
        "total_profit",
        value_score().alias("customer_value_score"),
    )


def _rank_score(customers: DataFrame, measure: str, small_is_good: bool) -> Column:
    """1 + floor(5 w / n), where w of the n customers with a value have a worse one.

    w reaches s/5 of n exactly for values better than the one at that place
    from the worst, so four order statistics decide the score of everyone.
    """
    n = customers.agg(F.count(measure)).first()[0]
    value, score = F.col(measure), F.lit(1)
    if n:
        places = [-(-s * n // SCORES) - 1 for s in range(1, SCORES)]
        for limit in order_statistics(customers, measure, [n - 1 - p if small_is_good else p for p in places]):
            score += (value < limit if small_is_good else value > limit).cast("int")
    return F.when(value.isNotNull(), score)


def rfm_scores(customers: DataFrame) -> DataFrame:
    """Score customers from 1 (worst) to 5 on recency, frequency and monetary value.

    ``customers`` has one row per ``customer_id``; it is read several times, so
    callers cache it.  Equal values get equal scores, a null value none.
    ``rfm_cell`` joins the three digits and is null when one is missing.
    """
    scores = {
        "r_score": _rank_score(customers, "recency", small_is_good=True),
        "f_score": _rank_score(customers, "frequency", small_is_good=False),
        "m_score": _rank_score(customers, "monetary", small_is_good=False),
    }
    scored = customers.select("customer_id", "recency", "frequency", "monetary", *[c.alias(name) for name, c in scores.items()])
    return scored.withColumn("rfm_cell", F.concat(*scores))


def segment_migration(previous: DataFrame, current: DataFrame) -> DataFrame:
    """How customers moved between two labellings, and the sales they carry.

    Both have one row per ``customer_id`` with a ``segment_name``; ``current``
    has ``monetary`` as well.  A customer that is missing from one of them, or
    has no name there, belongs to the segment null.  ``pct_of_previous`` is the
    percent of all customers with the same previous segment.
    """
    both = previous.select("customer_id", F.col("segment_name").alias("previous_segment")).join(
        current.select("customer_id", F.col("segment_name").alias("current_segment"), "monetary"), "customer_id", "full"
    )
    moves = both.groupBy("previous_segment", "current_segment").agg(F.count("*").alias("customers"), total("monetary").alias("total_sales"))
    everyone = F.sum("customers").over(Window.partitionBy("previous_segment"))
    return moves.select(
        "previous_segment", "current_segment", "customers", safe_div(F.col("customers") * 100, everyone).alias("pct_of_previous"), "total_sales"
    )
