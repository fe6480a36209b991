"""Named customer segments: cluster profiles, naming rules and segment reports.

``seg`` in this module is a per-customer table with the customer features
and a ``segment_name`` (and usually ``cluster``).  Reports group it by
segment name, a handful of groups however many customers there are, so the
windows over their results are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import exact_avg, exact_sum, round2, round2_sum, safe_div
from orderlens.operators.clustering import CLUSTER_FEATURES
from orderlens.operators.common import not_null, rank_groups
from orderlens.operators.quantiles import exact_quantiles

PROFILE_MEASURES = CLUSTER_FEATURES + ("total_sales", "total_profit")

# Segment names, from the most to the least valuable rule.
CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
POTENTIAL = "Potential Loyalists"
AT_RISK = "At Risk"
LOST = "Lost Customers"
NEW = "New Customers"


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Per cluster: rounded means of seven customer measures, size and percent of customers."""
    agg = clustered.groupBy("cluster").agg(
        *[round2(exact_avg(F.col(c))).alias(c) for c in PROFILE_MEASURES],
        F.count(F.lit(1)).cast("bigint").alias("size"),
    )
    share = safe_div(F.col("size"), F.sum("size").over(Window.partitionBy())) * 100
    return agg.withColumn("pct", share).select(
        F.col("cluster").cast("int").alias("cluster"), *PROFILE_MEASURES, "size", "pct"
    )


def default_naming_rules(v: Column, r: Column, q: dict[str, Column]) -> list[tuple[Column, str]]:
    """The value/recency rules, first match wins; the last name is the fallback."""
    return [
        ((v > q["v75"]) & (r < q["r25"]), CHAMPIONS),
        (v > q["v75"], LOYAL),
        ((v > q["v50"]) & (r < q["r50"]), POTENTIAL),
        (v > q["v50"], AT_RISK),
        (r > q["r75"], LOST),
    ]


def name_segments(profiles: DataFrame, rules=default_naming_rules, fallback: str = NEW) -> DataFrame:
    """Name each cluster from its mean value score and recency against the
    quartiles of those means across clusters (unweighted, interpolated)."""
    everything = Window.partitionBy()
    v, r = F.col("customer_value_score"), F.col("recency")
    withq = profiles.withColumns(
        {
            "_vq": F.percentile(v, [0.25, 0.5, 0.75]).over(everything),
            "_rq": F.percentile(r, [0.25, 0.5, 0.75]).over(everything),
        }
    )
    q = {
        "v25": F.col("_vq")[0], "v50": F.col("_vq")[1], "v75": F.col("_vq")[2],
        "r25": F.col("_rq")[0], "r50": F.col("_rq")[1], "r75": F.col("_rq")[2],
    }
    name = None
    for cond, label in rules(v, r, q):
        name = F.when(cond, label) if name is None else name.when(cond, label)
    name = name.otherwise(fallback) if name is not None else F.lit(fallback)
    return withq.select(F.col("cluster").cast("int").alias("cluster"), name.alias("segment_name"))


def label_customers(features: DataFrame, assigned: DataFrame, names: DataFrame) -> DataFrame:
    """Every customer with its cluster and that cluster's name (k name rows, broadcast)."""
    return (
        features.join(assigned.select("customer_id", "cluster"), "customer_id")
        .join(F.broadcast(names), "cluster", "left")
    )


def join_segments(features: DataFrame, lookup: DataFrame) -> DataFrame:
    """seg: customer features inner-joined with a one-row-per-customer segment lookup."""
    return features.join(lookup.select("customer_id", "cluster", "segment_name"), "customer_id")


def segment_summary(seg: DataFrame) -> DataFrame:
    """Per named segment: customers and rounded means and sums of the features."""
    def avg(c):
        return round2(exact_avg(F.col(c)))

    def tot(c):
        return round2_sum(F.coalesce(exact_sum(F.col(c)), F.lit(0)))

    return seg.where(not_null("segment_name")).groupBy("segment_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        avg("recency").alias("avg_recency"),
        avg("frequency").alias("avg_frequency"),
        avg("monetary").alias("avg_monetary"),
        avg("total_sales").alias("avg_total_sales"),
        tot("total_sales").alias("sum_total_sales"),
        avg("total_profit").alias("avg_total_profit"),
        tot("total_profit").alias("sum_total_profit"),
        avg("avg_profit_margin").alias("avg_profit_margin"),
        avg("customer_value_score").alias("avg_customer_value_score"),
    )


def segment_distribution(seg: DataFrame) -> DataFrame:
    """Customers and percent per segment, ranked, with the number of segments."""
    counts = seg.where(not_null("segment_name")).groupBy("segment_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )
    everything = Window.partitionBy()
    ranked = rank_groups(counts, [F.desc("customers"), F.asc("segment_name")])
    return ranked.select(
        "segment_name",
        "customers",
        (safe_div(F.col("customers"), F.sum("customers").over(everything)) * 100).alias("pct"),
        "rank",
        F.count(F.lit(1)).over(everything).cast("int").alias("segments"),
    )


def segment_avg_sales(seg: DataFrame) -> DataFrame:
    """Mean customer total sales per segment, ranked highest first."""
    means = seg.where(not_null("segment_name")).groupBy("segment_name").agg(
        exact_avg(F.col("total_sales")).cast("double").alias("avg_total_sales")
    )
    return rank_groups(means, [F.desc("avg_total_sales"), F.asc("segment_name")])


def region_segment_crosstab(seg: DataFrame) -> DataFrame:
    """Customers per (region, segment name), the full grid with zeros.

    Both lists are short; each region carries the list of names, which makes
    the grid.
    """
    counts = seg.where(not_null("region", "segment_name")).groupBy("region", "segment_name").agg(F.count(F.lit(1)).alias("customers"))
    names = seg.where(not_null("segment_name")).agg(F.collect_set("segment_name").alias("names"))
    regions = seg.where(not_null("region")).select("region").distinct().withColumn("one", F.lit(1))
    grid = regions.join(names.withColumn("one", F.lit(1)), "one").select("region", F.explode("names").alias("segment_name"))
    return grid.join(counts, ["region", "segment_name"], "left").select(
        "region", "segment_name", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")
    )


def edge_bin(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """Bin index 0..bins-1 of x for edges lo + i*width, left-closed, last bin closed.

    The index is the number of inner edges at or below x, so it agrees with
    the edges reported next to it.
    """
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(bins - 1)),
        F.lit(0),
        lambda acc, i: acc + F.when(x >= lo + i * width, 1).otherwise(0),
    )


def value_score_histogram(seg: DataFrame, bins: int = 20) -> DataFrame:
    """Per segment, customers in equal-width value-score bins over the segment's own range."""
    named = seg.where(not_null("segment_name") & F.col("customer_value_score").isNotNull())
    bounds = named.groupBy("segment_name").agg(
        F.min("customer_value_score").alias("mn"), F.max("customer_value_score").alias("mx")
    )
    bounds = bounds.select(
        "segment_name",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    counts = (
        named.join(bounds, "segment_name")
        .withColumn("bin", edge_bin(F.col("customer_value_score"), F.col("lo"), F.col("w"), bins))
        .groupBy("segment_name", "bin")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    grid = bounds.select("segment_name", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["segment_name", "bin"], "left").select(
        "segment_name",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
    )


def segment_box_stats(seg: DataFrame, metrics: Sequence[str] = ("avg_profit_margin", "recency")) -> DataFrame:
    """Quartiles, whiskers (last values within 1.5 IQR) and outlier counts per segment and metric."""
    long = seg.where(not_null("segment_name")).select(
        "segment_name",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])).alias("e"),
    ).select("segment_name", "e.metric", "e.v").where(F.col("v").isNotNull())
    q = exact_quantiles(long, "v", [0.25, 0.5, 0.75], by=["segment_name", "metric"])
    quart = q.groupBy("segment_name", "metric").agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("prob") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("prob") == 0.75, F.col("quantile"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    stats = long.join(F.broadcast(quart), ["segment_name", "metric"]).groupBy(
        "segment_name", "metric", "q1", "median", "q3"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min(F.when(F.col("v") >= lo_f, F.col("v"))).alias("low_whisker"),
        F.max(F.when(F.col("v") <= hi_f, F.col("v"))).alias("high_whisker"),
    )
    outliers = long.join(F.broadcast(stats.select("segment_name", "metric", "low_whisker", "high_whisker")),
                         ["segment_name", "metric"]).groupBy("segment_name", "metric").agg(
        F.count_if((F.col("v") < F.col("low_whisker")) | (F.col("v") > F.col("high_whisker"))).cast("bigint").alias("outliers")
    )
    return stats.join(outliers, ["segment_name", "metric"]).select(
        "segment_name", "metric", "n", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers"
    )


def segment_heatmap(seg: DataFrame, features: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """Segment means of the clustering features, min-max scaled per feature across segments."""
    means = seg.where(not_null("segment_name")).groupBy("segment_name").agg(
        *[F.avg(F.col(c).cast("double")).alias(c) for c in features]
    )
    long = means.select(
        "segment_name",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("mean")) for c in features])).alias("e"),
    ).select("segment_name", "e.feature", "e.mean")
    per_feature = Window.partitionBy("feature")
    lo, hi = F.min("mean").over(per_feature), F.max("mean").over(per_feature)
    scaled = F.when(hi == lo, F.lit(0.0)).otherwise((F.col("mean") - lo) / (hi - lo))
    return long.withColumn("scaled", scaled)


def rfm_points(seg: DataFrame) -> DataFrame:
    """Recency, frequency, monetary, cluster and name of every labelled customer."""
    return seg.select("customer_id", "recency", "frequency", "monetary", "cluster", "segment_name")
