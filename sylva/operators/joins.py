"""Join helpers, most of them for small, bounded tables.

A table is broadcast only after its size is checked against a bound.
The table is checkpointed first (to the session's checkpoint folder), so
the check and the later join read the same materialised rows instead of
recomputing the aggregation that produced them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.sources.storage import work_root

# Registries and per-bucket count tables stay far below this many rows.
BROADCAST_MAX_ROWS = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a small derived table to the shared checkpoint folder, cutting its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per value of ``key``, for tables in which few rows are repeated.

    Rows are dealt out by key first, so that they are sorted once and not also before they are sent. The
    number of partitions stays as set in ``spark.sql.shuffle.partitions``, which keeps all cores busy
    where the work that follows takes much longer than its few bytes suggest.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key).dropDuplicates([key])


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows: Column | None = None) -> DataFrame:
    """Materialise ``df`` and mark it for broadcast when it has at most ``max_rows`` rows.

    ``rows`` is an aggregate that counts the entries inside rows of arrays
    instead. Beyond the bound the table joins by shuffle like any other.
    """
    df = materialize(df)
    size = df.agg(F.count("*") if rows is None else rows).first()[0] or 0
    return F.broadcast(df) if size <= max_rows else df
