"""Array expressions for score and feature vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Votes closer than this are a tie; sums of normalised leaf counts differ by
# rounding only, never by a real margin this small.
TIE_DECIMALS = 9


def vector_sum(c: Column) -> Column:
    """Sum of an array of doubles of any length; an empty array gives 0.0."""
    return F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x)


def argmax_index(c: Column, decimals: int | None = None) -> Column:
    """0-based position of the largest value, lowest position on a tie; empty or null gives null."""
    scores = c if decimals is None else F.transform(c, lambda x: F.round(x, decimals))
    return F.when(F.size(c) > 0, (F.array_position(scores, F.array_max(scores)) - 1).cast("int"))
