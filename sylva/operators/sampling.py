"""Reproducible splits, holdouts, folds and mini-batch draws.

Every choice comes from a hash of the row key and a seed, so it does not
depend on partitioning, row order or a rerun. Exact-size holdouts avoid a
global sort: rows fall into hash buckets, a small table of bucket counts
locates the one boundary bucket per group, and only that bucket is ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.functions.hashing import hashed_normal, hashed_order, hashed_uniform
from sylva.operators.joins import materialize, small_side

# Hash buckets used to rank rows without a global sort (2**16).
BUCKET_BITS = 16
_ORDER_BITS = 60


def split_weighted(df: DataFrame, key: str, weights: Sequence[float] = (0.7, 0.3),
                   names: Sequence[str] = ("train", "test"), seed: int = 42, out: str = "split") -> DataFrame:
    """Assign each row independently to a split with the given weights; sizes are approximate."""
    total = float(sum(weights))
    u = hashed_uniform(f"split{seed}", F.col(key))
    expr, acc = None, 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(out, expr)


def _ceil_decimal(n: Column, fraction: float) -> Column:
    """ceil(n * fraction) computed in decimal, so 100 * 0.07 is 7, not 8."""
    frac = Decimal(str(fraction))
    return F.ceil(n.cast("decimal(20,0)") * F.lit(frac)).cast("bigint")


def rank_within(df: DataFrame, key: str, seed: int, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Number rows 0.. within each group in a seeded random order, without a global sort.

    Returns the rows with ``_rank`` and the per-group counts ``(by..., _n)``.
    Rows hash into 2**16 buckets; one aggregation counts rows per bucket, a
    window over that small table gives each bucket's offset, and rows are
    ranked only inside their bucket.
    """
    order = hashed_order(f"rank{seed}", F.col(key))
    with_b = df.withColumn("_o", order).withColumn("_b", F.shiftright("_o", _ORDER_BITS - BUCKET_BITS))
    counts = materialize(with_b.groupBy(*by, "_b").agg(F.count("*").alias("_c")))
    w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_b", F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("_off"))
    groups = counts.groupBy(*by).agg(F.sum("_c").alias("_n"))
    offsets = small_side(offsets)
    ranked = with_b.join(offsets, [*by, "_b"], "inner")
    inner = Window.partitionBy(*by, "_b").orderBy("_o", key)
    ranked = ranked.withColumn("_rank", F.col("_off") + F.row_number().over(inner) - 1).drop("_o", "_b", "_off")
    return ranked, groups


def exact_holdout(df: DataFrame, key: str, fraction: float, seed: int = 42, by: Sequence[str] = (),
                  out: str = "split") -> DataFrame:
    """Mark exactly ceil(n * fraction) rows of each group as 'test', chosen at random by key; the rest 'train'.

    Only rows of the bucket where the test set ends are ranked; every other
    bucket is wholly in or out, known from the bucket counts alone.
    """
    order = hashed_order(f"holdout{seed}", F.col(key))
    with_b = df.withColumn("_o", order).withColumn("_b", F.shiftright("_o", _ORDER_BITS - BUCKET_BITS))
    counts = with_b.groupBy(*by, "_b").agg(F.count("*").alias("_c"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    plan = counts.select(
        *by, "_b", "_c",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_before"),
        _ceil_decimal(F.sum("_c").over(whole), fraction).alias("_target"),
    ).select(*by, "_b", (F.col("_target") - F.col("_before")).alias("_need"), "_c")
    plan = small_side(plan)
    rows = with_b.join(plan, [*by, "_b"], "inner")
    settled = rows.where((F.col("_need") <= 0) | (F.col("_need") >= F.col("_c"))).withColumn(
        out, F.when(F.col("_need") <= 0, F.lit("train")).otherwise(F.lit("test")))
    boundary = rows.where((F.col("_need") > 0) & (F.col("_need") < F.col("_c")))
    rank = F.row_number().over(Window.partitionBy(*by, "_b").orderBy("_o", key))
    boundary = boundary.withColumn(out, F.when(rank <= F.col("_need"), F.lit("test")).otherwise(F.lit("train")))
    return settled.unionByName(boundary).drop("_o", "_b", "_need", "_c")


def kfold(df: DataFrame, key: str, k: int = 5, seed: int = 42, out: str = "fold") -> DataFrame:
    """Put each row in one of ``k`` folds at random by key, about equally."""
    u = hashed_uniform(f"fold{seed}", F.col(key))
    return df.withColumn(out, F.least(F.floor(u * k), F.lit(k - 1)).cast("int"))


def sample_batches(pool: DataFrame, key: str, steps: int = 500, size: int = 10, seed: int = 7) -> DataFrame:
    """Draw ``steps`` mini-batches of ``size`` keys from the pool, uniformly with replacement.

    Pool rows get a dense random-order number (see :func:`rank_within`);
    each draw hashes (step, slot) to a number below the pool size and joins
    to it. The draws, not the pool, are broadcast: their count is a parameter.
    """
    spark = pool.sparkSession
    ranked, groups = rank_within(pool.select(key), key, seed)
    p = groups.first()["_n"]
    if not p:
        return spark.createDataFrame([], "step int, slot int, " + f"{key} bigint")
    draws = spark.range(steps * size).select(
        (F.col("id") / size + 1).cast("int").alias("step"),
        (F.col("id") % size).cast("int").alias("slot"),
    )
    draw_key = F.concat_ws("/", F.col("step"), F.col("slot"))
    draws = draws.withColumn("_rank", F.least(F.floor(hashed_uniform(f"draw{seed}", draw_key) * p),
                                              F.lit(p - 1)).cast("bigint"))
    return F.broadcast(draws).join(ranked, "_rank").select("step", "slot", key)


def random_features(spark: SparkSession, n: int, cols: Sequence[str] = ("a", "b", "c", "d", "e"),
                    seed: int = 42) -> DataFrame:
    """``n`` rows of independent standard-normal columns, reproducible by seed and id alone."""
    ids = spark.range(n)
    return ids.select(F.col("id"), *[hashed_normal(f"{seed}/{c}", F.col("id")).alias(c) for c in cols])


def z_bound(n: int) -> float:
    return 5.0 / math.sqrt(n) if n else float("inf")
