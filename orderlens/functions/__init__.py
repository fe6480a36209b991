"""Column expressions shared by the operators; all run JVM-side."""

from orderlens.functions.text import MISSING_MARKERS, is_missing, null_if_missing
from orderlens.functions.parsing import parse_timestamp, parse_decimal
from orderlens.functions.numeric import (
    DECIMAL_TYPE,
    exact_avg,
    exact_sum,
    joined_sum,
    round2,
    round2_sum,
    safe_div,
    sum_parts,
)

__all__ = [
    "MISSING_MARKERS",
    "is_missing",
    "null_if_missing",
    "parse_timestamp",
    "parse_decimal",
    "DECIMAL_TYPE",
    "exact_avg",
    "exact_sum",
    "joined_sum",
    "sum_parts",
    "round2",
    "round2_sum",
    "safe_div",
]
