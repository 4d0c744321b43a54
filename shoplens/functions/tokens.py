"""Search tokens: word runs of a text, lower-cased and accent-folded.

A token is a maximal run of Unicode letters and digits; a single ``.`` or
``'`` between two such characters stays inside it, so ``3.5mm`` and
``l'été`` are one token each.  Finding the runs is a Java regular
expression evaluated inside the JVM.  Folding (lower case, canonical
decomposition, combining marks dropped) needs Unicode normalisation, which
Spark SQL lacks, so it is one Arrow-batched pandas function over whole token
arrays; pure-ASCII tokens skip the normalisation.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

# Letters and digits, with single inner dots or apostrophes.
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:[.'][\p{L}\p{N}]+)*"


def fold(text: str) -> str:
    """Lower case, canonical decomposition, combining marks removed."""
    low = text.lower()
    if low.isascii():
        return low
    return "".join(c for c in unicodedata.normalize("NFD", low)
                   if not unicodedata.category(c).startswith("M"))


@pandas_udf(ArrayType(StringType()))
def _fold_arrays(tokens: pd.Series) -> pd.Series:
    return tokens.map(lambda arr: None if arr is None else [fold(t) for t in arr])


def raw_tokens(text: Column) -> Column:
    """The token runs of the text in their original spelling, in text order."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def gaps(text: Column) -> Column:
    """The text between tokens: one more element than there are tokens."""
    return F.split(text, TOKEN_PATTERN, -1)


def fold_tokens(tokens: Column) -> Column:
    """Normalised form of each token of an array."""
    return _fold_arrays(tokens)


def analyze(text: Column) -> Column:
    """Normalised tokens of a text, in order, repeats kept."""
    return fold_tokens(raw_tokens(text))
