"""Shared inputs of the jobs in :mod:`orderlens.plans`.

A job receives a folder holding the source tables (one Parquet table per
name).  Cleaning is the expensive common step, so the first job of a session
that needs ``tx`` runs it once, stores the cleaned lines under the shared
result folder, and every later job of the session scans that stored table.
Reading the stored table also cuts the lineage: a lost executor costs a
re-read, never a re-run of de-duplication and fences.
"""

from __future__ import annotations

import hashlib
import threading
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import cleaning
from orderlens.operators import customers as customer_ops
from orderlens.session import settings
from orderlens.sources import (
    read_cleaned,
    read_order_lines,
    read_segment_assignments,
    read_slice_requests,
    segment_lookup,
    write_cleaned,
)
from orderlens.sources.storage import results_dir, write_table

_LOCK = threading.RLock()
_MEMO: dict[tuple, object] = {}


def table_path(data_dir: str, name: str) -> str:
    """Location of source table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of stored result ``name`` for the tables in ``data_dir``."""
    return f"{results_dir(spark, data_dir)}/{name}"


def fingerprint(spark: SparkSession, path: str) -> str:
    """Changes whenever a file of the table at ``path`` is added, removed or replaced."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(jvm_path):
        return ""
    found, waiting = [], [jvm_path]
    while waiting:
        for status in store.listStatus(waiting.pop()):
            if status.isDirectory():
                waiting.append(status.getPath())
            else:
                found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


def memo_key(spark: SparkSession, data_dir: str, what: str, tables: tuple[str, ...] = ("order_lines",)) -> tuple:
    """Identifies a remembered result: the session, the folder, the state of the tables it reads, and the result."""
    state = tuple(fingerprint(spark, table_path(data_dir, table)) for table in tables)
    return spark.sparkContext.applicationId, data_dir.rstrip("/"), state, what


def _memo(spark: SparkSession, data_dir: str, what: str, build, tables: tuple[str, ...] = ("order_lines",)):
    key = memo_key(spark, data_dir, what, tables)
    with _LOCK:
        if key not in _MEMO:
            _MEMO[key] = build()
        return _MEMO[key]


def forget(spark: SparkSession, data_dir: str | None = None) -> None:
    """Drop memoised inputs of this session (all folders, or one)."""
    app = spark.sparkContext.applicationId
    with _LOCK:
        for key in list(_MEMO):
            if key[0] == app and (data_dir is None or key[1] == data_dir.rstrip("/")):
                value = _MEMO.pop(key)
                if isinstance(value, DataFrame):
                    value.unpersist()


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed order lines, as stored."""
    return read_order_lines(spark, table_path(data_dir, "order_lines"))


@dataclass
class CleanedRun:
    """Stored cleaned lines with the audit of the run that produced them."""

    tx: DataFrame
    audit: DataFrame
    fences: DataFrame
    path: str


def run_cleaning(spark: SparkSession, data_dir: str, approximate: bool = False) -> CleanedRun:
    """Clean the landed lines, store them (replacing earlier output) and the audit."""
    path = output_path(spark, data_dir, "cleaned_lines")
    stored = read_order_lines(spark, table_path(data_dir, "order_lines"))
    with settings(spark, cleaning.PARSE_SETTINGS):
        result = cleaning.clean_lines(stored, approximate=approximate, input_rows=stored.count())
        try:
            write_cleaned(result.tx, path)
        finally:
            result.release()
    audit = cleaning.audit_frame(spark, result)
    fences = cleaning.fence_frame(spark, result.fences)
    write_table(audit, output_path(spark, data_dir, "cleaning_audit"))
    write_table(fences, output_path(spark, data_dir, "cleaning_fences"))
    return CleanedRun(read_cleaned(spark, path), audit, fences, path)


def cleaned(spark: SparkSession, data_dir: str) -> CleanedRun:
    """Cleaned lines of ``data_dir``, cleaned at most once per session."""
    return _memo(spark, data_dir, "cleaned", lambda: run_cleaning(spark, data_dir))


def tx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned line table."""
    return cleaned(spark, data_dir).tx


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features of the cleaned lines, cached for the session."""

    def build():
        return customer_ops.customer_features(tx(spark, data_dir)).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    return _memo(spark, data_dir, "features", build)


def segments(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The stored segment lookup (one row per customer), or None when absent."""
    assignments = read_segment_assignments(spark, table_path(data_dir, "segment_assignments"))
    return None if assignments is None else segment_lookup(assignments)


def slice_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored dashboard filter selections."""
    return read_slice_requests(spark, table_path(data_dir, "slice_requests"))
