"""Reading the serving logs: final replies, fallback answers and per-request facts."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.sources.storage import add_part, read_merged

REPLY_FIELDS = ("status", "latency_us", "output", "replied_at", "model_name", "model_version")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One row per (request_id, attempt): repeated reply rows are copies."""
    return replies.dropDuplicates(["request_id", "attempt"])


def final_replies(replies: DataFrame) -> DataFrame:
    """Per request, the reply with the highest attempt, plus how many distinct attempts there were."""
    d = distinct_replies(replies)
    return d.groupBy("request_id").agg(
        F.max_by(F.struct("attempt", *REPLY_FIELDS), "attempt").alias("_r"),
        F.count("*").cast("int").alias("attempts"),
    ).select("request_id", "attempts", "_r.*")


def with_fallback(requests: DataFrame, replies: DataFrame, applications: DataFrame) -> DataFrame:
    """Each request with its final reply and the answer a client gets.

    The answer is the reply's output when it is 'ok' within the app's
    latency objective, else the app's default output (``is_default``).
    """
    final = final_replies(replies)
    apps = applications.dropDuplicates(["app_name"]).select("app_name", "default_output", "slo_micros")
    joined = requests.join(final, "request_id", "left").join(apps, "app_name", "left")
    in_time = (F.col("status") == "ok") & (F.col("latency_us") <= F.col("slo_micros"))
    in_time = F.coalesce(in_time, F.lit(False))
    return joined.withColumns({
        "answer": F.when(in_time, F.col("output")).otherwise(F.col("default_output")),
        "is_default": ~in_time,
        "error": F.when(F.col("status") == "error", F.col("output")),
    })


def merge_reply_facts(spark: SparkSession, table_dir: str, requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Upsert requests and their serving outcome into a request fact table keyed by request_id.

    The table keeps the set of attempts seen and the reply with the highest
    attempt, so merging the same rows again, or in batches in any order,
    gives the same table. A reply that arrives before its request waits in the
    table; only requests that have arrived are returned.
    """
    incoming = distinct_replies(replies).groupBy("request_id").agg(
        F.array_sort(F.collect_set("attempt")).alias("_attempts"),
        F.max_by(F.struct("attempt", *REPLY_FIELDS), "attempt").alias("_final"))
    arrived = requests.select("request_id", F.col("app_name").alias("_app"), F.col("received_at").alias("_at"))
    rows = arrived.join(incoming, "request_id", "full")
    no_attempts = F.array().cast("array<int>")
    current = read_merged(spark, table_dir, ["request_id"])
    if current is None:
        changed = rows.select("request_id", F.col("_app").alias("app_name"), F.col("_at").alias("received_at"),
                              F.coalesce("_attempts", no_attempts).alias("attempt_list"), F.col("_final").alias("final"))
    else:
        newer = F.col("final").isNull() | (F.col("_final.attempt") > F.col("final.attempt"))
        merged = {
            "app_name": F.coalesce("app_name", "_app"),
            "received_at": F.coalesce("received_at", "_at"),
            "attempt_list": F.array_sort(F.array_union(F.coalesce("attempt_list", no_attempts),
                                                       F.coalesce("_attempts", no_attempts))),
            "final": F.when(newer, F.col("_final")).otherwise(F.col("final")),
        }
        same = [value.eqNullSafe(F.col(name)) for name, value in merged.items()]
        changed = rows.join(current, "request_id", "left").where(~reduce(and_, same)).select(
            "request_id", *(value.alias(name) for name, value in merged.items()))
    return add_part(spark, table_dir, changed, ["request_id"]).where(F.col("received_at").isNotNull())
