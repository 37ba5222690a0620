"""How many intervals are open at once, for intervals of any number and keys of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylva.operators.serving import utc_date

# Time is cut into slices of so many microseconds, each counted by a task of its own.
SLICE_MICROS = 600_000_000


def peak_open(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per ``key`` and UTC ``day``, the largest number of intervals open at one instant (``peak_open``) and the first such instant (``peak_at``).

    An interval is open from ``start`` until just before ``end``; one that is null or empty is never
    open. Days on which nothing was open are left out. What is open when a slice of time begins follows from the sums of
    the slices before it, so that slices of one key are swept side by side.
    """
    rows = intervals.where(F.col(end) > F.col(start)).select(F.col(key), F.col(start).alias("_from"), F.col(end).alias("_to"))
    day = F.expr("INTERVAL 24 hours")
    # A day that begins with open intervals gets an event for its first instant.
    midnight = F.timestamp_seconds(F.unix_date(utc_date("_from")).cast("long") * 86_400) + day
    days = F.when(midnight < F.col("_to"), F.sequence(midnight, F.col("_to") - F.expr("INTERVAL 1 microsecond"), day)).otherwise(F.array().cast("array<timestamp>"))
    events = rows.select(key, F.explode(F.concat(
        F.array(F.struct(F.col("_from").alias("at"), F.lit(1).alias("change")), F.struct(F.col("_to").alias("at"), F.lit(-1).alias("change"))),
        F.transform(days, lambda d: F.struct(d.alias("at"), F.lit(0).alias("change"))))).alias("e"))
    changes = events.groupBy(key, F.col("e.at").alias("at")).agg(F.sum("e.change").alias("change"))
    changes = changes.withColumn("_slice", F.floor(F.unix_micros("at") / SLICE_MICROS))
    sums = changes.groupBy(F.col(key).alias("_key"), F.col("_slice").alias("_at_slice")).agg(F.sum("change").alias("_sum"))
    earlier = Window.partitionBy("_key").orderBy("_at_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("_key", "_at_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried"))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_slice") == F.col("_at_slice"))
    within = Window.partitionBy(key, "_slice").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    level = changes.join(carried, same).withColumn("_open", F.col("_carried") + F.sum("change").over(within))
    peak = F.max(F.struct(F.col("_open"), (-F.unix_micros("at")).alias("_before"))).alias("p")
    return level.where(F.col("_open") > 0).groupBy(key, utc_date("at").alias("day")).agg(peak).select(
        key, "day", F.col("p._open").cast("long").alias("peak_open"), F.timestamp_micros(-F.col("p._before")).alias("peak_at"))
