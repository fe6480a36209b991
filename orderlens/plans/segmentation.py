"""Customer jobs: features, clustering, naming and segment reports.

Two clusterings appear here.  ``segment_customers`` fits k-means (choosing
k by silhouette unless given).  The "fixed" clustering uses the scaled
vectors of the eight customers with the smallest ids as centres; it is
deterministic, which makes the downstream reports reproducible.  Segment
reports over stored assignments use the segment lookup table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import clustering as cl
from orderlens.operators import customers as customer_ops
from orderlens.operators import loyalty, segment_model
from orderlens.operators import segments as seg_ops
from orderlens.plans import context
from orderlens.sources.storage import write_table

FIXED_K = 8
SWEEP_MAX_K = 10
RESTARTS = 10
SEED = 42
SILHOUETTE_ANCHORS = 2000
TRAINING_END = dt.datetime(2024, 1, 1)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.features(spark, data_dir).select(*customer_ops.RFM_COLUMNS)


def customer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.features(spark, data_dir).select(*customer_ops.ATTRIBUTE_COLUMNS)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.features(spark, data_dir)


def most_valuable_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_ops.most_valuable_customers(context.features(spark, data_dir))


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    return context._memo(
        spark, data_dir, "scaled",
        lambda: cl.standardize(context.features(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK),
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir)


@dataclass
class FixedClustering:
    assigned: DataFrame
    profiles: DataFrame
    names: DataFrame


def _fixed(spark: SparkSession, data_dir: str) -> FixedClustering:
    def build():
        scaled = _scaled(spark, data_dir)
        centres = cl.smallest_id_centroids(scaled, FIXED_K)
        assigned = cl.assign_clusters(scaled, centres).persist(StorageLevel.MEMORY_AND_DISK)
        clustered = context.features(spark, data_dir).join(assigned.select("customer_id", "cluster"), "customer_id")
        profiles = seg_ops.cluster_profiles(clustered).persist(StorageLevel.MEMORY_AND_DISK)
        names = seg_ops.name_segments(profiles).persist(StorageLevel.MEMORY_AND_DISK)
        return FixedClustering(assigned, profiles, names)

    return context._memo(spark, data_dir, "fixed_clustering", build)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fixed(spark, data_dir).assigned.select("customer_id", "cluster", "distance")


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.cluster_inertia(_fixed(spark, data_dir).assigned)


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.silhouette(_fixed(spark, data_dir).assigned, anchors=None).select(
        "silhouette", "customers", "clusters"
    )


def sampled_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.silhouette(_fixed(spark, data_dir).assigned, anchors=SILHOUETTE_ANCHORS).select(
        "silhouette", "anchors", "customers"
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fixed(spark, data_dir).profiles


def name_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fixed(spark, data_dir).names


def label_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    fixed = _fixed(spark, data_dir)
    labelled = seg_ops.label_customers(context.features(spark, data_dir), fixed.assigned, fixed.names)
    return labelled.select(
        "customer_id", "cluster", "segment_name", "recency", "frequency", "monetary",
        "customer_value_score", "region",
    )


def _fit_fixed_k(spark: SparkSession, data_dir: str, k: int = FIXED_K, restarts: int = RESTARTS, seed: int = SEED) -> cl.KMeansFit:
    """Best of several fits for one k; the k sweep runs the very same default
    starts, so its fit is reused when the sweep already ran."""

    def build():
        sweep_key = context.memo_key(spark, data_dir, "sweep")
        if (restarts, seed) == (RESTARTS, SEED) and sweep_key in context._MEMO and k in context._MEMO[sweep_key][1]:
            return context._MEMO[sweep_key][1][k]
        return cl.fit_kmeans(_scaled(spark, data_dir), k, restarts, seed)

    return context._memo(spark, data_dir, f"fit_{k}_{restarts}_{seed}", build)


def fit_kmeans(spark: SparkSession, data_dir: str, k: int = FIXED_K, restarts: int = RESTARTS, seed: int = SEED) -> DataFrame:
    scaled = _scaled(spark, data_dir)
    return cl.centroid_table(spark, scaled, _fit_fixed_k(spark, data_dir, k, restarts, seed))


def _sweep(spark: SparkSession, data_dir: str, max_error: float | None = None):
    return context._memo(
        spark, data_dir, "sweep" if max_error is None else f"sweep_{max_error}",
        lambda: cl.cluster_sweep(_scaled(spark, data_dir), SWEEP_MAX_K, RESTARTS, max_error=max_error),
    )


def cluster_sweep(spark: SparkSession, data_dir: str, max_error: float | None = None) -> DataFrame:
    """Quality of each number of clusters; ``max_error`` allows estimated silhouettes, for millions of customers."""
    return _sweep(spark, data_dir, max_error)[0]


def choose_k(spark: SparkSession, data_dir: str, max_error: float | None = None) -> DataFrame:
    return cl.choose_k(_sweep(spark, data_dir, max_error)[0])


def segment_with_fit(spark: SparkSession, features: DataFrame, scaled: DataFrame, fit: cl.KMeansFit) -> DataFrame:
    """Assign, renumber by value, profile, name and label every customer."""
    assigned = cl.assign_clusters(scaled, fit.centroids)
    assigned = cl.renumber(assigned, cl.ranked_clusters(assigned, features))
    clustered = features.join(assigned.select("customer_id", "cluster"), "customer_id")
    names = seg_ops.name_segments(seg_ops.cluster_profiles(clustered))
    return clustered.join(F.broadcast(names), "cluster", "left")


def store_segments(spark: SparkSession, seg: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the per-customer segments and the segment summary; return them read back."""
    seg_path, summary_path = f"{out_dir}/customer_segments", f"{out_dir}/segment_summary"
    write_table(seg, seg_path)
    stored = spark.read.parquet(seg_path)
    write_table(seg_ops.segment_summary(stored).coalesce(1), summary_path)
    return stored, spark.read.parquet(summary_path)


SEGMENT_COLUMNS = [
    "customer_id", "recency", "frequency", "monetary", "avg_profit_margin", "customer_value_score",
    "cluster", "segment_name",
]


def segment_customers(spark: SparkSession, data_dir: str, max_error: float | None = None) -> DataFrame:
    """Choose k by silhouette (estimated within ``max_error``, if given), fit, name and store the segments and their summary."""
    features = context.features(spark, data_dir)
    scaled = _scaled(spark, data_dir)
    sweep, fits = _sweep(spark, data_dir, max_error)
    best = cl.choose_k(sweep).first()
    fit = fits[best["k"]]
    seg = segment_with_fit(spark, features, scaled, fit)
    out_dir = context.output_path(spark, data_dir, "segmentation")
    write_table(
        spark.createDataFrame([(best["k"], best["silhouette"])], "k int, silhouette double"),
        f"{out_dir}/chosen_k",
    )
    stored, _ = store_segments(spark, seg.select(*SEGMENT_COLUMNS, "total_sales", "total_profit", "region"), out_dir)
    return stored.select(*SEGMENT_COLUMNS)


def segment_customers_fixed_k(
    spark: SparkSession, data_dir: str, k: int = FIXED_K, restarts: int = RESTARTS, seed: int = SEED
) -> DataFrame:
    """Fit a given number of clusters, name and store the segments and their summary."""
    features = context.features(spark, data_dir)
    scaled = _scaled(spark, data_dir)
    seg = segment_with_fit(spark, features, scaled, _fit_fixed_k(spark, data_dir, k, restarts, seed))
    out_dir = context.output_path(spark, data_dir, "segmentation_fixed_k")
    stored, _ = store_segments(spark, seg.select(*SEGMENT_COLUMNS, "total_sales", "total_profit", "region"), out_dir)
    return stored.select("customer_id", "cluster", "segment_name")


def train_segment_model(
    spark: SparkSession, data_dir: str, path: str, training_end: dt.datetime = TRAINING_END, k: int = FIXED_K, restarts: int = RESTARTS, seed: int = SEED
) -> None:
    """Learn segments from the orders before ``training_end`` and store the model at ``path``."""
    early = context.tx(spark, data_dir).where(F.col("order_date") < F.lit(training_end).cast("timestamp_ntz"))
    features = customer_ops.customer_features(early).persist(StorageLevel.MEMORY_AND_DISK)
    segment_model.save_model(spark, segment_model.fit_segments(features, k, restarts, seed), path)
    features.unpersist()


def label_with_saved_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Label today's customers with the model stored at ``path``, without fitting anything.

    Without a path, a model is trained on the orders before ``TRAINING_END``
    and stored with the other results first.
    """
    if path is None:
        path = context.output_path(spark, data_dir, "segment_model")
        train_segment_model(spark, data_dir, path)
    return segment_model.label(context.features(spark, data_dir), segment_model.load_model(spark, path))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.customer_history(context.tx(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.rfm_scores(context.features(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from the stored segment lookup to the fixed clustering of today's customers."""
    return loyalty.segment_migration(_lookup(spark, data_dir), label_customers(spark, data_dir))


# --- reports over the stored segment lookup ----------------------------------


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    lookup = context.segments(spark, data_dir)
    if lookup is None:
        raise FileNotFoundError("no segment_assignments table in " + data_dir)
    return lookup


def _seg(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg_ops.join_segments(context.features(spark, data_dir), _lookup(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg_ops.segment_summary(_seg(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg_ops.segment_distribution(_seg(spark, data_dir))


def segment_avg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg_ops.segment_avg_sales(_seg(spark, data_dir))


def region_segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg_ops.region_segment_crosstab(_seg(spark, data_dir))


def value_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg_ops.value_score_histogram(_seg(spark, data_dir))


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg_ops.segment_box_stats(_seg(spark, data_dir))


def segment_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg_ops.segment_heatmap(_seg(spark, data_dir))


def rfm_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg_ops.rfm_points(_seg(spark, data_dir))
