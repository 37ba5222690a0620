"""Feature transforms: assemble, extract, index labels and slots, scale.

Fitting learns a few numbers with one aggregation (label counts, slot
values, means and deviations); applying them is a projection, so scoring
stays a narrow, shuffle-free stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.operators.joins import small_side


def assemble_vector(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Concatenate columns into an ``array<double>`` in the order given."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in cols]))


def extract_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """A vector of a subset of columns, with the item names alongside."""
    names = F.array(*[F.lit(c) for c in cols])
    return assemble_vector(df, cols, out).withColumn("item_names", names)


def index_labels(df: DataFrame, label: str = "label") -> DataFrame:
    """Label to index, most frequent first, ties by label in code-point order: ``(label, label_index, n)``.

    One aggregation over the rows; the ranking runs over the distinct labels only.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("label"))) - 1
    return counts.select("label", rank.cast("int").alias("label_index"), "n")


def apply_label_index(df: DataFrame, index: DataFrame, label: str = "label", out: str = "label_index") -> DataFrame:
    """Attach the learned index to each row; a label missing from the map fails the job."""
    small = small_side(index.select(F.col("label").alias("_l"), F.col("label_index").alias(out)))
    joined = df.join(small,
                     F.col(label) == F.col("_l"), "left").drop("_l")
    return joined.withColumn(
        out, F.when(F.col(out).isNull() & F.col(label).isNotNull(),
                    F.raise_error(F.concat(F.lit("unseen label: "), F.col(label)))).otherwise(F.col(out)).cast("int"))


def index_categorical(df: DataFrame, slots: Sequence[Column], max_categories: int = 4) -> DataFrame:
    """``(slot, value, category)`` for slots with at most ``max_categories`` distinct values.

    The value 0.0 gets category 0 when present, the rest follow in ascending
    order. Continuous slots give no rows.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("slot"), s.cast("double").alias("value")) for i, s in enumerate(slots)
    ]))).where(F.col("value").isNotNull()).distinct()
    small = pairs.groupBy("slot").agg(F.count("*").alias("k")).where(F.col("k") <= max_categories)
    values = pairs.join(small.select("slot"), "slot", "left_semi")
    order = Window.partitionBy("slot").orderBy(F.when(F.col("value") == 0.0, 0).otherwise(1), "value")
    return values.select("slot", "value", (F.row_number().over(order) - 1).cast("int").alias("category"))


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column, in one aggregation."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def _scaled(c: str, mean: float | None, sd: float | None) -> str:
    divisor = 1.0 if not sd else sd
    return f"(`{c}` - CAST('{float(mean or 0.0)!r}' AS DOUBLE)) / CAST('{float(divisor)!r}' AS DOUBLE)"


def scaler_stage(stats: dict[str, tuple[float, float]], out: dict[str, str] | None = None) -> SQLTransformer:
    """A fitted scaler as a Spark ML stage: ``(x - mean) / deviation``, dividing by 1 when it is 0.

    Being a stock stage, it saves and loads with any pipeline and runs on streams.
    """
    out = out or {c: c for c in stats}
    kept = ", ".join(f"{_scaled(c, m, s)} AS `{out[c]}`" for c, (m, s) in stats.items())
    return SQLTransformer(statement=f"SELECT *, {kept} FROM __THIS__" if set(out.values()) - set(stats)
                          else f"SELECT * EXCEPT ({', '.join(f'`{c}`' for c in stats)}), {kept} FROM __THIS__")


def standard_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Scale each column by its mean and population deviation learned on ``df``."""
    stats = fit_scaler(df, cols)
    return scaler_stage(stats).transform(df)


def fit_extract_scale(df: DataFrame, cols: Sequence[str], out: dict[str, str]) -> PipelineModel:
    """Fit the extract-then-scale chain on ``df`` and return it as one fitted model.

    The chain reads only the extracted columns ``cols`` and appends their
    scaled values under the names in ``out``; other columns (row keys) pass
    through, so the same fitted chain applies to any table with those columns.
    """
    stats = fit_scaler(df.select(*cols), cols)
    return PipelineModel(stages=[scaler_stage(stats, out)])
