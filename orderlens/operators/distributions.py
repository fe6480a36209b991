"""Equal-width bands and histograms over cleaned lines.

The observed range is one global min/max aggregate; each line's band is the
number of inner edges it passes, computed from the same edge values that
are reported, and a fixed grid of bands is left-joined so empty bands stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.segments import edge_bin


def _edges_grid(spark, bins: int, lo: float, w: float) -> DataFrame:
    return spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(w)).alias("bin_start"),
        (F.lit(lo) + (F.col("id") + 1) * F.lit(w)).alias("bin_end"),
    )


def discount_impact(tx: DataFrame, bands: int = 5) -> DataFrame:
    """Mean margin in equal-width, right-closed discount bands over the observed range.

    Band 0 is closed at both ends; a constant discount puts every line in the
    middle band.
    """
    spark = tx.sparkSession
    lines = tx.where(F.col("discount").isNotNull())
    lo, hi = lines.agg(F.min("discount"), F.max("discount")).first()
    if lo is None:
        grid = spark.range(bands).select(F.col("id").cast("int").alias("band"))
        return grid.select(
            "band", F.lit(None).cast("double").alias("band_start"), F.lit(None).cast("double").alias("band_end"),
            F.lit(0).cast("bigint").alias("lines"), F.lit(None).cast("double").alias("avg_profit_margin"),
        )
    # Each edge is worked out by itself: multiples of a rounded width would miss values on an edge.
    edges = [lo + i * (hi - lo) / bands for i in range(bands + 1)]
    if lo == hi:
        band = F.lit(bands // 2)
    else:
        band = sum(((F.col("discount") > edge).cast("int") for edge in edges[1:-1]), F.lit(0))
    per = lines.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("lines"), F.avg("profit_margin").alias("avg_profit_margin")
    )
    rows = [(i, start, end) for i, (start, end) in enumerate(zip(edges, edges[1:]))]
    grid = spark.createDataFrame(rows, "band int, band_start double, band_end double")
    return grid.join(F.broadcast(per), "band", "left").select(
        "band", "band_start", "band_end",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        "avg_profit_margin",
    ).orderBy("band")


def margin_histogram(tx: DataFrame, bins: int = 50) -> DataFrame:
    """Line counts in equal-width margin bins (left-closed, last bin closed) and the mean margin."""
    spark = tx.sparkSession
    lines = tx.where(F.col("profit_margin").isNotNull())
    row = lines.agg(F.min("profit_margin"), F.max("profit_margin"), F.avg("profit_margin")).first()
    lo, hi, avg = row[0], row[1], row[2]
    if lo is None:
        return _edges_grid(spark, bins, 0.0, 0.0).select(
            "bin", F.lit(None).cast("double").alias("bin_start"), F.lit(None).cast("double").alias("bin_end"),
            F.lit(0).cast("bigint").alias("lines"), F.lit(None).cast("double").alias("mean_margin"),
        )
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    b = edge_bin(F.col("profit_margin"), F.lit(lo), F.lit(w), bins)
    per = lines.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("lines"))
    return _edges_grid(spark, bins, lo, w).join(F.broadcast(per), "bin", "left").select(
        "bin", "bin_start", "bin_end",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.lit(avg).cast("double").alias("mean_margin"),
    ).orderBy("bin")
