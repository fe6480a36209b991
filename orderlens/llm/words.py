"""Counting and cutting words, where a word is a run of anything but ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^ \t-\r]+"


def word_count(text: str = "text") -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_range(text: str, first: str, words: str) -> Column:
    """``words`` words of a text from word ``first`` (0-based) on, joined by blanks."""
    found = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return F.array_join(F.slice(found, F.col(first).cast("int") + 1, F.col(words).cast("int")), " ")
