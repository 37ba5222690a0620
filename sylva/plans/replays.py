"""Answering failed requests again, and adding the answers to the reply log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import payloads, serving
from sylva.operators.joins import materialize
from sylva.operators.server import ANSWERED, Server
from sylva.plans.requests import distinct_requests
from sylva.sources.storage import add_part, job_path, read_merged
from sylva.sources.tables import AB_TESTS, REPLIES, read_table

NOW = datetime(2026, 3, 31, tzinfo=timezone.utc)
_KEY = ["request_id", "attempt"]


def reply_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """All replies so far: those that were served and those that a replay added."""
    served = read_table(spark, data_dir, "replies")
    added = read_merged(spark, job_path(spark, data_dir, "tables", "replayed_replies"), _KEY)
    return served if added is None else served.unionByName(added.select(*REPLIES.names))


def replay_failed_requests(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Answer every request whose last reply failed or is missing with the model versions live ``now``.

    Answers are added to the reply log as a further attempt, so a later run takes up only requests that
    still fail. Returns the outcome of every request taken up, in this run or an earlier one.
    """
    last = serving.final_replies(reply_log(spark, data_dir)).select("request_id", "attempt", "status")
    failed = distinct_requests(spark, data_dir).join(last, "request_id", "left").where(
        F.coalesce(F.col("status") != "ok", F.lit(True)))
    failed = failed.select("request_id", "app_name", F.lit(now).alias("received_at"), "body", F.col("received_at").alias("asked_at"),
                           (F.coalesce("attempt", F.lit(0)) + 1).cast("int").alias("attempt"))
    server = Server(*(read_table(spark, data_dir, t) for t in ("applications", "app_links", "model_versions")),
                    spark.createDataFrame([], AB_TESTS), read_table(spark, data_dir, "forest_nodes"), default_without_forest=True)
    served = server.serve(failed).select("request_id", "status", "model_name", "model_version", "answers")
    is_answered = F.col("status") == ANSWERED
    outcomes = failed.select("request_id", "attempt", "asked_at").join(served, "request_id").select(
        "request_id", "attempt", "asked_at", F.col("status").alias("outcome"),
        *(F.when(is_answered, F.col(c)).alias(c) for c in ("model_name", "model_version", "answers")))
    outcomes = materialize(outcomes)
    replies = outcomes.where(F.col("outcome") == ANSWERED).select(
        *_KEY, "model_name", "model_version", F.lit(now).alias("replied_at"),
        (F.unix_micros(F.lit(now)) - F.unix_micros("asked_at")).alias("latency_us"), F.lit("ok").alias("status"),
        payloads.encode_answers(F.col("answers")).alias("output"), "answers")
    table = add_part(spark, job_path(spark, data_dir, "tables", "replayed_replies"), replies, _KEY)
    columns = [*_KEY, "outcome", "model_name", "model_version", "answers"]
    return table.withColumn("outcome", F.lit(ANSWERED)).select(*columns).unionByName(
        outcomes.where(F.col("outcome") != ANSWERED).select(*columns))
