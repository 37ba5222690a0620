"""Top-k per group without funnelling a hot group through one task.

Rows of each group are first spread over salt buckets by a hash of a tie
breaking column; each bucket keeps its own top k, and only those survivors
(at most k per bucket) are ranked per group. A group holding a third of all
rows is therefore ranked by many tasks, and the final ranking sees at most
``k * buckets`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, salt: str,
          buckets: int = SALT_BUCKETS, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``; ``salt`` spreads a group over buckets."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt)), F.lit(buckets)))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
    survivors = local.where(F.col("_r") <= k).drop("_r", "_salt")
    ranked = survivors.withColumn(rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank) <= k).withColumn(rank, F.col(rank).cast("int"))
