"""CSV exports of order lines, read by the names in their header."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import null_if_missing
from orderlens.sources.order_lines import TEXT_COLUMNS

REQUIRED_HEADERS = ("customer_id", "sales", "profit")
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def column_name(header: str) -> str:
    """``Sub-Category`` and ``sub category`` both mean ``sub_category``."""
    return re.sub(r"[^a-z0-9]+", "_", header.strip().lower()).strip("_")


def read_exports(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Order lines of several CSV exports, whatever the order of their columns.

    Each path is one export (a file or a folder of files with the same
    header).  Columns that an export lacks are null and unknown ones are
    ignored; one without a customer, sales or profit column raises an error.
    Missing markers become null; any other text stays as it is.
    """

    def one(path: str) -> DataFrame:
        lines = spark.read.options(**CSV_OPTIONS, multiLine=True, inferSchema=False).csv(path)
        lines = lines.toDF(*map(column_name, lines.columns))
        lacking = [c for c in REQUIRED_HEADERS if c not in lines.columns]
        if lacking:
            raise ValueError(f"{path} has no column {', '.join(lacking)}")

        def text(name: str):
            return null_if_missing(F.col(name)) if name in lines.columns else F.lit(None).cast("string")

        row_id = F.col("row_id") if "row_id" in lines.columns else F.lit(None)
        return lines.select(row_id.cast("bigint").alias("row_id"), *[text(c).alias(c) for c in TEXT_COLUMNS])

    return reduce(DataFrame.unionByName, map(one, paths))
