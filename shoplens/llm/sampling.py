"""Bounded samples to fit models on, and the rows kept out of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """About a third of all keys, which models never learn from."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def hashed_sample(rows: DataFrame, label_col: str, id_col: str, rows_a_label: int) -> DataFrame:
    """About ``rows_a_label`` rows of each label, chosen by the hash of their id; all rows of rarer labels.

    Only the number of rows by label is gathered.  The sample is a filter, so
    nothing is sorted or shuffled, however common a label is.
    """
    counts = rows.groupBy(label_col).count().collect()
    spot = F.xxhash64(F.lit("sample"), F.col(id_col)) / F.lit(2.0 ** 64) + 0.5
    wanted = [F.col(label_col).eqNullSafe(F.lit(r[label_col])) & (spot <= rows_a_label / r["count"]) for r in counts]
    return rows.filter(reduce(Column.__or__, wanted, F.lit(False)))
