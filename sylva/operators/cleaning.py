"""Typing and checking raw specimen exports.

Exports arrive as text: features hold blanks, placeholders, comma decimals
and unit suffixes, labels differ in white space. These operators type the
features strictly, tag each row with the first rule it breaks, and split
the table into rows training may use and rows to quarantine. Nothing here
fails on bad text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.text import label_text, parse_decimal

FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def cast_features(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Cast text feature columns to doubles in place; text that is not a plain number becomes null."""
    return df.withColumns({c: parse_decimal(c) for c in cols})


def first_failing_feature(cols: Sequence[str] = FEATURES) -> Column:
    """Name of the first column, in the given order, that is null after the cast."""
    expr = F.lit(None).cast("string")
    for c in reversed(cols):
        expr = F.when(F.col(c).isNull(), F.lit(c)).otherwise(expr)
    return expr


def distinct_specimens(specimens: DataFrame) -> DataFrame:
    """One row per specimen_id: repeated export rows are identical copies."""
    return specimens.dropDuplicates(["specimen_id"])


def typed_specimens(specimens: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Distinct specimens with cast features, a trimmed ``label`` and the first broken rule as ``reason``.

    ``reason`` is the first feature that does not cast, else ``no_label`` when
    the species is missing or blank, else null.
    """
    typed = cast_features(distinct_specimens(specimens), cols).withColumn("label", label_text("species"))
    reason = F.coalesce(first_failing_feature(cols), F.when(F.col("label").isNull(), F.lit("no_label")))
    return typed.withColumn("reason", reason)


def validate_inputs(specimens: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """``(specimen_id, reason)`` for every distinct specimen; a null reason marks a usable row."""
    return typed_specimens(specimens, cols).select("specimen_id", "reason")


def featured_specimens(specimens: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Distinct specimens whose features all cast, labelled or not."""
    t = typed_specimens(specimens, cols)
    return t.where(first_failing_feature(cols).isNull())


def clean_labelled(specimens: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Distinct specimens that training may use: every feature cast and a non-blank label."""
    return typed_specimens(specimens, cols).where(F.col("reason").isNull())
