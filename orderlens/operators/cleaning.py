"""Cleaning of landed order lines into ``tx``.

Steps, in order:
  1. missing markers become null in every text column;
  2. order and ship dates are parsed (bad dates become null, the line stays);
  3. lines without customer, sales or profit are dropped;
  4. re-delivered copies (equal in every column but row_id and ingested_at)
     collapse to the copy with the smallest row_id;
  5. sales, quantity, discount and profit are parsed as plain decimals;
  6. sales outside the interquartile fences (or null) are dropped;
  7. profit outside the fences of the step-6 survivors (or null) is dropped;
then order year, order month and profit margin are added.

Because the fences of step 7 are computed on the survivors of step 6, the
two filters are applied one after the other, never from the same input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import null_if_missing, parse_decimal, parse_timestamp, safe_div
from orderlens.operators.quantiles import approx_quantiles, quantiles_with_stats

DATE_COLUMNS = ("order_date", "ship_date")
MEASURE_COLUMNS = ("sales", "quantity", "discount", "profit")
REQUIRED_COLUMNS = ("customer_id", "sales", "profit")
DEDUPE_IGNORED = ("row_id", "ingested_at")
LINE_MARKS = ("order_id", "product_id", "sales")
REPEAT_SLOTS = 2**28
#: The JVM never compiles a method above 8000 bytes, and parsing all columns in one takes more.
PARSE_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
AUDIT_STAGES = (
    (1, "input"),
    (2, "complete"),
    (3, "deduplicated"),
    (4, "sales_fence"),
    (5, "profit_fence"),
)


def mark_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Step 1: null out missing markers in the given (default: all string) columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: null_if_missing(F.col(c)) for c in columns})


def parse_dates(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Step 2: replace date texts by TIMESTAMP_NTZ values (unparseable -> null)."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_timestamp(F.col(c)) for c in present})


def drop_incomplete(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Step 3: keep lines where every required column has a value."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _maybe_repeated(df: DataFrame, told_by: Sequence[str]) -> DataFrame:
    """``df`` with ``repeated``: false only on rows that no other row equals in ``told_by``.

    Hashes that occur more than once are set in a bitmap, broadcast in pieces of
    512 slots; it is bounded whatever the number of rows.
    """
    hashes = df.groupBy(F.xxhash64(*told_by).alias("_hash")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    slots = hashes.select((F.pmod("_hash", F.lit(REPEAT_SLOTS)) + 1).alias("_slot"))
    maps = slots.groupBy(F.bitmap_bucket_number("_slot").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_map"))
    cut = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.struct(((F.col("_bucket") - 1) * 64 + i).alias("_piece"), F.substring("_map", i * 64 + 1, F.lit(64)).alias("_bits")))
    pieces = maps.select(F.inline(cut)).where(F.col("_bits") != F.lit(bytes(64)))
    placed = df.withColumn("_slot", F.pmod(F.xxhash64(*told_by), F.lit(REPEAT_SLOTS))).withColumn("_piece", F.shiftright("_slot", 9))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright("_slot", 3) % 64 + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (F.col("_slot") % 8).cast("int")) == 1, F.lit(False))
    return placed.join(F.broadcast(pieces), "_piece", "left").withColumn("repeated", is_set).drop("_piece", "_slot", "_bits")


def collapse_copies(df: DataFrame, ignored: Sequence[str] = DEDUPE_IGNORED, told_by: Sequence[str] = ()) -> DataFrame:
    """Step 4: one row per group of copies, keeping the smallest row_id.

    Rows are copies when equal in every column except ``ignored`` (nulls
    compare equal).  The result has the compared columns, the kept
    ``row_id``, the kept row's ``ingested_at`` when present, and ``copies``
    (group size).  Only rows that equal another one in ``told_by`` are
    shuffled: a few compared columns that differ between most rows and are
    cheap to read (default: all compared ones).  Aggregation is partial on the
    map side, so even a hot group of copies sends one row per task.
    """
    keys = [c for c in df.columns if c not in ignored]
    aggs = [F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("copies")]
    kept = ["row_id", F.lit(1).cast("long").alias("copies")]
    if "ingested_at" in df.columns:
        aggs.append(F.min_by("ingested_at", "row_id").alias("ingested_at"))
        kept.append("ingested_at")
    marked = _maybe_repeated(df, [c for c in told_by if c in keys] or keys)
    return marked.where(~F.col("repeated")).select(*keys, *kept).unionByName(marked.where("repeated").groupBy(*keys).agg(*aggs))


def parse_measures(df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """Step 5: replace measure texts by doubles (not a plain decimal -> null)."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_decimal(F.col(c)) for c in present})


def add_calendar_and_margin(df: DataFrame) -> DataFrame:
    """Order year and month, and profit margin in percent (null when sales is 0)."""
    return df.withColumns(
        {
            "order_year": F.year("order_date").cast("int"),
            "order_month": F.month("order_date").cast("int"),
            "profit_margin": safe_div(F.col("profit"), F.col("sales")) * 100,
        }
    )


@dataclass
class Fence:
    """Interquartile-range fence of one measure."""

    measure: str
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None
    rows_in: int
    rows_removed: int = 0

    def keep(self) -> F.Column:
        """Rows inside the inclusive fence; null values fail."""
        if self.lower is None:
            return F.lit(False)
        return F.col(self.measure).between(F.lit(self.lower), F.lit(self.upper)) & F.col(
            self.measure
        ).isNotNull()


def iqr_fence(
    df: DataFrame,
    measure: str,
    k: float = 1.5,
    approximate: bool = False,
    accuracy: int = 10_000,
    stats: dict | None = None,
) -> Fence:
    """Quartiles and fences ``q1 - k*iqr`` .. ``q3 + k*iqr`` of a measure.

    Exact quartiles come from the distributed selection in
    :mod:`orderlens.operators.quantiles`; ``approximate=True`` uses a
    mergeable sketch instead (one pass, rank error at most ``n / accuracy``).
    ``stats`` may carry ``rows``, ``n``, ``mn`` and ``mx`` (all rows, non-null
    values, min, max) when the caller already aggregated them.
    """
    if stats is None:
        stats = measure_stats(df, measure)
    if approximate:
        q1, q3 = approx_quantiles(df, measure, [0.25, 0.75], accuracy)
    else:
        q1, q3 = quantiles_with_stats(
            df, measure, [0.25, 0.75], stats["n"], stats["mn"], stats["mx"]
        )
    rows_in = stats["rows"]
    if q1 is None:
        return Fence(measure, None, None, None, None, rows_in, rows_in)
    iqr = q3 - q1
    return Fence(measure, q1, q3, q1 - k * iqr, q3 + k * iqr, rows_in)


def measure_stats(df: DataFrame, measure: str, *extra) -> dict:
    """All rows, non-null values, min and max of a measure in one aggregate."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(measure).alias("n"),
        F.min(measure).alias("mn"),
        F.max(measure).alias("mx"),
        *extra,
    ).first()
    return row.asDict()


@dataclass
class CleanResult:
    """Cleaned lines plus the bookkeeping of how they were obtained."""

    tx: DataFrame
    fences: list[Fence]
    stage_rows: list[int]
    staged: DataFrame = field(repr=False)

    def release(self) -> None:
        """Drop the cached intermediate once ``tx`` has been stored."""
        self.staged.unpersist()


def typed_unique_lines(raw: DataFrame) -> DataFrame:
    """Steps 1-5: typed, complete, de-duplicated lines (no fences yet)."""
    complete = drop_incomplete(parse_dates(mark_missing(raw)))
    return parse_measures(collapse_copies(complete, told_by=LINE_MARKS))


def clean_lines(
    raw: DataFrame,
    k: float = 1.5,
    approximate: bool = False,
    input_rows: int | None = None,
) -> CleanResult:
    """Steps 1-7 plus calendar fields and margin.

    The de-duplicated, typed lines are cached once because the two fences
    and the final filter all scan them; stage row counts fall out of the
    same scans.  ``input_rows`` may carry the input size when the caller
    knows it cheaply (a Parquet row count is metadata only).
    """
    staged = typed_unique_lines(raw).persist(StorageLevel.MEMORY_AND_DISK)
    rows = input_rows if input_rows is not None else raw.count()
    return _fence_and_finish(rows, staged, k, approximate)


def clean_typed_lines(lines: DataFrame, k: float = 1.5, approximate: bool = False) -> CleanResult:
    """Steps 4, 6 and 7 for lines that arrive typed (no text to parse)."""
    staged = collapse_copies(lines, ignored=("row_id",), told_by=LINE_MARKS).persist(StorageLevel.MEMORY_AND_DISK)
    return _fence_and_finish(None, staged, k, approximate)


def chained_fences(
    staged: DataFrame, k: float = 1.5, approximate: bool = False, *extra
) -> tuple[Fence, Fence, DataFrame, dict]:
    """Sales fence, then the profit fence of its survivors, with rows removed.

    Returns both fences, the surviving lines and the first aggregate (which
    also carries any ``extra`` aggregates over ``staged``).
    """
    s_stats = measure_stats(staged, "sales", *extra)
    sales_fence = iqr_fence(staged, "sales", k, approximate, stats=s_stats)
    after_sales = staged.where(sales_fence.keep())
    p_stats = measure_stats(after_sales, "profit")
    sales_fence.rows_removed = sales_fence.rows_in - p_stats["rows"]
    profit_fence = iqr_fence(after_sales, "profit", k, approximate, stats=p_stats)
    kept = after_sales.where(profit_fence.keep())
    profit_fence.rows_removed = profit_fence.rows_in - kept.count()
    return sales_fence, profit_fence, kept, s_stats


def _fence_and_finish(input_rows, staged, k, approximate) -> CleanResult:
    # One aggregate gives the stage-2 and stage-3 sizes and the sales stats.
    sales_fence, profit_fence, kept, s_stats = chained_fences(
        staged, k, approximate, F.sum("copies").alias("lines")
    )
    stage_rows = [
        input_rows,
        int(s_stats["lines"] or 0),
        s_stats["rows"],
        profit_fence.rows_in,
        profit_fence.rows_in - profit_fence.rows_removed,
    ]
    tx = add_calendar_and_margin(kept).drop("copies")
    return CleanResult(tx, [sales_fence, profit_fence], stage_rows, staged)


def audit_frame(spark, result: CleanResult) -> DataFrame:
    """Rows at each cleaning stage and how many the stage removed."""
    rows, prev = [], None
    for (step, stage), n in zip(AUDIT_STAGES, result.stage_rows):
        rows.append((step, stage, n, 0 if prev is None or n is None else prev - n))
        prev = n
    return spark.createDataFrame(rows, "step int, stage string, rows bigint, removed bigint")


def fence_frame(spark, fences: Sequence[Fence]) -> DataFrame:
    """One row per fence: quartiles, bounds and the rows it saw and removed."""
    return spark.createDataFrame(
        [(f.measure, f.q1, f.q3, f.lower, f.upper, f.rows_in, f.rows_removed) for f in fences],
        "measure string, q1 double, q3 double, lower double, upper double, "
        "rows_in bigint, rows_removed bigint",
    )
