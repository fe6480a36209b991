"""A customer segmentation that is fitted once, stored, and applied to later customers.

The model holds what labelling needs: mean and deviation of each feature, and
the centre and name of each cluster.  Its table has one row per cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import clustering as cl
from orderlens.operators.segments import cluster_profiles, name_segments
from orderlens.sources.storage import write_table

MODEL_SCHEMA = "cluster int, segment_name string, center array<double>, features array<string>, means array<double>, deviations array<double>"


@dataclass
class SegmentModel:
    """Scaling of the features, and per cluster its centre (scaled) and segment name."""

    features: list[str]
    means: list[float]
    deviations: list[float]
    centers: list[list[float]]
    names: list[str]


def fit_segments(features: DataFrame, k: int = 8, restarts: int = 10, seed: int = 42) -> SegmentModel:
    """Scale, cluster and name the customers of a feature table.

    Nulls count as 0.  Without customers there is nothing to learn, which
    raises a ``ValueError``; fewer different customers than ``k`` give fewer
    clusters.
    """
    columns = list(cl.CLUSTER_FEATURES)
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns]
    stats = features.agg(*[F.avg(c) for c in filled], *[F.stddev_pop(c) for c in filled]).first()
    if stats[0] is None:
        raise ValueError("no customers to learn segments from")
    means, deviations = list(stats[: len(columns)]), [s or 1.0 for s in stats[len(columns) :]]
    model = SegmentModel(columns, means, deviations, [], [])
    points = scaled(features, model).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model.centers = cl.fit_kmeans(points, k, restarts, seed).centroids
        assigned = cl.assign_clusters(points, model.centers).select("customer_id", "cluster")
        names = {r["cluster"]: r["segment_name"] for r in name_segments(cluster_profiles(features.join(assigned, "customer_id"))).collect()}
    finally:
        points.unpersist()
    model.names = [names[i] for i in range(len(model.centers))]
    return model


def scaled(features: DataFrame, model: SegmentModel) -> DataFrame:
    """``customer_id`` and the features on the scale of the customers learned from."""
    scale = zip(model.features, model.means, model.deviations)
    return features.select("customer_id", *[((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - m) / s).alias(f"z_{c}") for c, m, s in scale])


def save_model(spark: SparkSession, model: SegmentModel, path: str) -> None:
    """Store a model as a table at ``path``, in place of an earlier one."""
    rows = [(i, name, center, model.features, model.means, model.deviations) for i, (name, center) in enumerate(zip(model.names, model.centers))]
    write_table(spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1), path)


def load_model(spark: SparkSession, path: str) -> SegmentModel:
    """Read a stored model."""
    rows = sorted(spark.read.schema(MODEL_SCHEMA).parquet(path).collect(), key=lambda r: r["cluster"])
    first = rows[0]
    return SegmentModel(first["features"], first["means"], first["deviations"], [r["center"] for r in rows], [r["segment_name"] for r in rows])


def label(features: DataFrame, model: SegmentModel) -> DataFrame:
    """Nearest cluster of every customer, with its name and centre and the distance to it."""
    nearest = cl.assign_clusters(scaled(features, model), model.centers)
    known = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(center).alias("center")) for name, center in zip(model.names, model.centers)])
    own = F.get(known, F.col("cluster"))
    return nearest.select("customer_id", "cluster", own["name"].alias("segment_name"), own["center"].alias("center"), "distance")
