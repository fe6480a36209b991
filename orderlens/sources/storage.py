"""Where results are stored, and small helpers to write and read them.

Result tables live under the cluster's shared folder, taken from the
session setting ``spark.checkpoint.dir``.  The same folder backs
``DataFrame.checkpoint()``, so everything a job writes survives the loss of
any executor.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or the checkpoint
    folder set on the SparkContext; raises when neither is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "orderlens stores results under spark.checkpoint.dir; "
            "set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def results_dir(spark: SparkSession, data_dir: str) -> str:
    """Per-input result folder: one namespace for each folder of source tables."""
    norm = os.path.normpath(data_dir)
    tag = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm) or "data"
    return f"{shared_root(spark)}/orderlens/{base}-{tag}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table can be listed at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` as a whole (Parquet)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored result table back, keeping the stored column order."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
