"""Segment lookup and dashboard slice requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SEGMENT_ASSIGNMENT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("segment_name", T.StringType()),
        T.StructField("assigned_at", T.TimestampNTZType()),
    ]
)

SLICE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("segment_name", T.StringType()),
    ]
)


def read_segment_assignments(spark: SparkSession, path: str) -> DataFrame | None:
    """Scan a stored segment assignment table; None when the table does not exist.

    Segment analyses are optional: a missing lookup means they are skipped,
    any other read error is raised.
    """
    from orderlens.sources.storage import table_exists

    if not table_exists(spark, path):
        return None
    return spark.read.schema(SEGMENT_ASSIGNMENT_SCHEMA).parquet(path)


def segment_lookup(assignments: DataFrame) -> DataFrame:
    """One row per customer: customer_id, cluster, segment_name.

    Repeated assignment rows are exact copies, so a distinct over the three
    columns leaves one row per customer.
    """
    return assignments.select("customer_id", "cluster", "segment_name").distinct()


def read_slice_requests(spark: SparkSession, path: str) -> DataFrame:
    """Scan stored dashboard filter selections."""
    return spark.read.schema(SLICE_REQUEST_SCHEMA).parquet(path)
