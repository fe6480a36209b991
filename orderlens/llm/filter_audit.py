"""What each quality filter removes, and what it would remove in any other order.

Filters overlap, so the documents that a filter removes depend on the filters
before it.  The audit counts, per part of the corpus, the documents that every
coalition of filters removes together.  The count of a step of any order is a
difference of two coalitions, and the Shapley value of a filter (its removals
averaged over all orders) is the exact solution of a weighted least-squares
fit to the coalitions.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import read
from orderlens.llm.words import WORD

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"


def text_rules(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails the filters A to D: short, repetitive, capitals, symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals.cast("long") > MOST_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike(SYMBOLS),
    }


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """Exact solution of a regular system of equations for several right-hand sides."""
    rows = [[*a, *b] for a, b in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[len(matrix) :] for row in rows]


def shapley_weights(n: int) -> list[list[int]]:
    """Per filter, the weight of every coalition's removals in n! times its Shapley value.

    The values minimise the squared error of explaining each coalition by the
    sum of its members, with the Shapley kernel as weight, under the condition
    that all values add up to the removals of all filters.
    """
    everyone = (1 << n) - 1
    kernel = {s: Fraction(n - 1, comb(n, k) * k * (n - k)) for s in range(1, everyone) if (k := s.bit_count())}
    normal = [[sum((w for s, w in kernel.items() if s >> i & s >> j & 1), Fraction(0)) for j in range(n)] + [Fraction(1)] for i in range(n)]
    right = [[kernel.get(s, Fraction(0)) * (s >> i & 1) for s in range(1 << n)] for i in range(n)]
    values = solve([*normal, [Fraction(1)] * n + [Fraction(0)]], [*right, [Fraction(s == everyone) for s in range(1 << n)]])
    return [[int(x * factorial(n)) for x in row] for row in values[:n]]


def failure_counts(docs: DataFrame, rules: dict[str, Column], labels: DataFrame) -> DataFrame:
    """Documents per ``part``, set of failed filters (bits of ``failed``), ``good`` and ``toxic``.

    The last bit is set for a text that a document with a smaller ``doc_id``
    has as well.  Copies are counted per part and failures before they meet,
    so a text with very many copies is a few rows.
    """
    failed = sum((F.when(rule, F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(rules.values())), F.lit(0))
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    same = ["part", "failed", "good", "toxic", "digest"]
    digest = F.when(F.col("doc_id").isNotNull(), F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    judged = docs.select("doc_id", "part", failed.alias("failed"), digest.alias("digest")).join(marks, "doc_id", "left")
    judged = judged.fillna(False, ["good", "toxic"]).groupBy("doc_id", *same).agg(F.count("*").alias("n"))
    texts = judged.groupBy(*same).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    is_first = F.col("first.doc_id").eqNullSafe(F.min("first.doc_id").over(Window.partitionBy("digest")))
    kept = F.when(is_first, F.col("first.n")).otherwise(0)
    both = F.array(
        F.struct(F.col("failed"), kept.alias("n")),
        F.struct((F.col("failed") + (1 << len(rules))).alias("failed"), (F.col("n") - kept).alias("n")),
    )
    split = texts.select("part", "good", "toxic", both.alias("both")).select("part", "good", "toxic", F.inline("both"))
    return split.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))


def order_report(counts: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of :func:`failure_counts`."""
    n = len(names)
    everyone = (1 << n) - 1

    def removals(condition: Column) -> Column:
        """Documents with a condition that each coalition removes, by its bits."""
        lost = [F.sum(F.when(condition & (F.col("failed").bitwiseAND(s) != 0), F.col("n")).otherwise(0)) for s in range(1 << n)]
        return F.array(*lost)

    parts = counts.groupBy("part").agg(
        F.sum("n").alias("documents"),
        removals(F.lit(True)).alias("removed"),
        removals(F.col("good")).alias("good"),
        removals(F.col("toxic")).alias("toxic"),
    )
    values = [sum((F.col("removed")[s] * w for s, w in enumerate(row) if w), F.lit(0)) for row in shapley_weights(n)]
    orders = F.explode(F.lit(["".join(order) for order in permutations(names)]))
    steps = parts.withColumn("shapley", F.array(*values)).withColumn("filter_order", orders)
    steps = steps.select("*", F.posexplode(F.split("filter_order", "")).alias("before_step", "name"))
    bit = lambda name: F.call_function("shiftleft", F.lit(1), F.instr(F.lit(names), name) - 1)
    earlier = F.aggregate(F.split(F.substring("filter_order", F.lit(1), F.col("before_step")), ""), F.lit(0), lambda s, x: s + F.when(x != "", bit(x)).otherwise(0))
    steps = steps.withColumns({"own": bit(F.col("name")), "earlier": earlier}).withColumn("now", F.col("own") + F.col("earlier"))
    here = lambda what: F.get(what, F.col("now")) - F.get(what, F.col("earlier"))
    return steps.select(
        "part",
        "filter_order",
        (F.col("before_step") + 1).alias("step"),
        (F.col("documents") - F.get("removed", F.col("now"))).alias("kept"),
        here("removed").alias("removed"),
        (F.get("removed", F.col("own")) - here("removed")).alias("redundant"),
        (F.col("removed")[everyone] - F.get("removed", everyone - F.col("own"))).alias("unique_fails"),
        here("good").alias("good_lost"),
        here("toxic").alias("toxic_lost"),
        F.get("shapley", F.instr(F.lit(names), F.col("name")) - 1).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of five filters on ``documents``, in all 120 orders, per source.

    The filters are those of :func:`text_rules`, and E: the text of a document
    with a smaller ``doc_id``.  A null text counts as empty and a null source
    as the empty one; a document without a ``doc_id`` never counts as a copy.
    A document is good or toxic when any of its ``labels`` says so.
    ``shapley`` is summed over the orders, not averaged, and so a whole number.
    No documents give no rows.
    """
    docs = read(spark, data_dir, "documents", "doc_id", "source", "text")
    docs = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rules = text_rules(F.col("text"))
    labels = read(spark, data_dir, "labels", "doc_id", "quality", "toxic")
    return order_report(failure_counts(docs, rules, labels), "".join([*rules, "E"]))
