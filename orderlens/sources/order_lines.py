"""Landed order lines: every business field arrives as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_COLUMNS = (
    "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "segment",
    "region", "state", "city", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit",
)

RAW_ORDER_LINE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
)


def read_order_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan landed order lines with the fixed all-text schema.

    Parquet is the default; CSV exports (with a header row) read with the
    same schema, so no type is ever guessed from the data.
    """
    reader = spark.read.schema(RAW_ORDER_LINE_SCHEMA)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("multiLine", False)
    return reader.format(fmt).load(path)
