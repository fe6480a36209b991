"""Reading source tables, and freeing the disk of tables no longer in use."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession


def free_unused(spark: SparkSession) -> None:
    """Let Spark delete shuffle files and checkpoints that nothing refers to any more.

    Spark does so only after the driver's JVM has collected garbage.  A loop
    with small plans and many shuffles seldom triggers that, and the files of
    all its turns would stay on the executors' disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Chosen columns of table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns)
