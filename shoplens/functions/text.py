"""Blank tests, Unicode-aware trimming and safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) turns \s into Unicode white space; Spark's trim() only strips spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ALL_SPACE = r"(?U)^\s*$"


def strip_ws(col: Column) -> Column:
    """Remove white space (tabs and Unicode spaces included) at both ends."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """True when the text is empty or white space only; null stays null."""
    return col.rlike(_ALL_SPACE)


def is_null_or_blank(col: Column) -> Column:
    return col.isNull() | is_blank(col)


def safe_rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0.0 when the divisor is 0."""
    return F.coalesce(
        F.try_divide(numerator.cast("double"), denominator.cast("double")),
        F.lit(0.0))
