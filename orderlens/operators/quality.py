"""Data-quality reports: profiles, missing values, statistics, previews.

Each report is one aggregate pass over the table; the per-column rows are
produced by exploding an array of structs built from that single result row,
so nothing is computed column by column on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import is_missing
from orderlens.operators.quantiles import exact_quantiles

TX_NUMERIC_COLUMNS = (
    "sales", "quantity", "discount", "profit", "order_year", "order_month", "profit_margin",
)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, non-null count, table size."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return agg.select(F.explode(F.array(*entries)).alias("e"), "_rows").select(
        F.col("e.position").cast("int").alias("position"),
        "e.column_name",
        "e.data_type",
        F.col("e.non_null").cast("bigint").alias("non_null"),
        F.col("_rows").cast("bigint").alias("total_rows"),
        F.lit(len(fields)).cast("int").alias("total_columns"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls and missing values (nulls plus missing markers in text) per column, and a total."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        missing = is_missing(c) if isinstance(f.dataType, T.StringType) else c.isNull()
        aggs += [F.count_if(c.isNull()).alias(f"_n{i}"), F.count_if(missing).alias(f"_m{i}")]
    agg = df.agg(*aggs)
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                 F.col(f"_m{i}").alias("missing"))
        for i, f in enumerate(fields)
    ]
    total = F.struct(
        F.lit("__total__").alias("column_name"),
        sum((F.col(f"_n{i}") for i in range(len(fields))), F.lit(0)).alias("nulls"),
        sum((F.col(f"_m{i}") for i in range(len(fields))), F.lit(0)).alias("missing"),
    )
    return agg.select(F.explode(F.array(*entries, total)).alias("e")).select(
        "e.column_name",
        F.col("e.nulls").cast("bigint").alias("nulls"),
        F.col("e.missing").cast("bigint").alias("missing"),
    )


def describe_numeric(tx: DataFrame, columns: Sequence[str] = TX_NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per numeric column.

    The columns are unpivoted into (column_name, value) so one distributed
    quantile job serves all of them.
    """
    long = tx.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                      for c in columns])
        ).alias("e")
    ).select("e.column_name", "e.v").persist(StorageLevel.MEMORY_AND_DISK)
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    try:
        q = exact_quantiles(long, "v", [0.25, 0.5, 0.75], by=["column_name"])
        moments = tx.sparkSession.createDataFrame(moments.collect(), moments.schema)
    finally:
        long.unpersist()
    qw = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(name)
          for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    names = tx.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(columns)], "column_name string, _pos int"
    )
    return (
        names.join(moments, "column_name", "left")
        .join(qw, "column_name", "left")
        .orderBy("_pos")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.col("mean").cast("double").alias("mean"),
            F.col("std").cast("double").alias("std"),
            F.col("min").cast("double").alias("min"),
            F.col("p25").cast("double").alias("p25"),
            F.col("p50").cast("double").alias("p50"),
            F.col("p75").cast("double").alias("p75"),
            F.col("max").cast("double").alias("max"),
        )
    )


def preview(df: DataFrame, n: int = 5, columns: Sequence[str] | None = None) -> DataFrame:
    """The first n rows in file order (smallest row_id), a distributed top-k."""
    out = df.orderBy("row_id").limit(n)
    return out.select(*columns) if columns else out


def dataset_summary(tx: DataFrame) -> DataFrame:
    """Lines, customers, date range, totals and mean margin of cleaned lines."""
    return tx.agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_sales"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("total_profit"),
        F.avg("profit_margin").alias("avg_profit_margin"),
    )
