"""The stored table of cleaned order lines (``tx``).

It is written partitioned by order year, so readers that ask for a date
range only list the matching year folders.  Reads use the fixed schema
below and never infer types: a CSV copy is read in FAILFAST mode, so a
stored value that does not parse stops the job instead of becoming null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import settings

CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("ship_date", T.TimestampNTZType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("order_year", T.IntegerType()),
        T.StructField("order_month", T.IntegerType()),
        T.StructField("profit_margin", T.DoubleType()),
    ]
)

CLEANED_COLUMNS = [f.name for f in CLEANED_SCHEMA.fields]
OPEN_YEARS = 16


def write_cleaned(tx: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the cleaned table at ``path`` as a whole, partitioned by order_year.

    A task keeps a file open for each of its years, up to ``OPEN_YEARS``, so that
    its lines need no sort; only lines of further years are sorted.
    """
    writer = tx.select(*CLEANED_COLUMNS).write.mode("overwrite").partitionBy("order_year")
    if fmt == "csv":
        writer = writer.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    with settings(tx.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_YEARS)}):
        writer.format(fmt).save(path)


def read_cleaned(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
) -> DataFrame:
    """Read cleaned lines back with the fixed schema.

    With both ``start_date`` and ``end_date`` the result keeps lines whose
    order date falls in the inclusive range, and only the order-year
    partitions of that range are read.
    """
    reader = spark.read.schema(CLEANED_SCHEMA)
    if fmt == "csv":
        reader = (
            reader.option("header", True)
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        )
    df = reader.format(fmt).load(path).select(*CLEANED_COLUMNS)
    if start_date is not None and end_date is not None:
        df = df.where(
            F.col("order_year").between(start_date.year, end_date.year)
            & F.to_date("order_date").between(F.lit(start_date), F.lit(end_date))
        )
    return df
