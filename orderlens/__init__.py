"""orderlens: retail order-line analytics on Spark DataFrames.

The library turns landed order lines into cleaned lines, customer features,
k-means customer segments, product / regional / seasonal portfolio tables,
dashboard slices and an insights document.  Every operator is a function
from DataFrames to a DataFrame, so Catalyst plans, prunes and pushes down
the whole chain.

Layout:
  functions/  column expressions (missing markers, parsing, rounding)
  sources/    readers and writers with fixed schemas
  operators/  the analytics, one module per theme
  plans/      runnable jobs that read a folder of tables and compose operators
  streaming/  Structured Streaming ingestion and live aggregates
"""

__version__ = "0.1.0"
