"""Readers and writers with fixed schemas; nothing is inferred from the data."""

from orderlens.sources.order_lines import (
    RAW_ORDER_LINE_SCHEMA,
    TEXT_COLUMNS,
    read_order_lines,
)
from orderlens.sources.lookups import (
    SEGMENT_ASSIGNMENT_SCHEMA,
    SLICE_REQUEST_SCHEMA,
    read_segment_assignments,
    read_slice_requests,
    segment_lookup,
)
from orderlens.sources.cleaned import (
    CLEANED_SCHEMA,
    read_cleaned,
    write_cleaned,
)
from orderlens.sources.storage import shared_root, table_exists, write_table, read_table

__all__ = [
    "RAW_ORDER_LINE_SCHEMA",
    "TEXT_COLUMNS",
    "read_order_lines",
    "SEGMENT_ASSIGNMENT_SCHEMA",
    "SLICE_REQUEST_SCHEMA",
    "read_segment_assignments",
    "read_slice_requests",
    "segment_lookup",
    "CLEANED_SCHEMA",
    "read_cleaned",
    "write_cleaned",
    "shared_root",
    "table_exists",
    "write_table",
    "read_table",
]
