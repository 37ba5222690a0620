"""Jobs over the reply log joined with requests and registries: fallbacks, latency, failures, A/B outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import ranking, routing, serving
from sylva.operators.open_requests import peak_open
from sylva.operators.serving import utc_date
from sylva.plans.requests import distinct_requests, route_by_application
from sylva.sources.storage import job_path
from sylva.sources.tables import read_table

# Relative rank error of the latency percentile sketches: 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "replies")


def score_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's served answer, or its application's default when the answer failed, timed out or was late."""
    out = serving.with_fallback(distinct_requests(spark, data_dir), _replies(spark, data_dir),
                                read_table(spark, data_dir, "applications"))
    return out.select("request_id", "app_name", "status", "latency_us", "answer", "is_default", "error")


def merge_replies_into_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each request's serving outcome into the request fact table."""
    table = serving.merge_reply_facts(spark, job_path(spark, data_dir, "tables", "request_facts"),
                                      distinct_requests(spark, data_dir), _replies(spark, data_dir))
    return table.select(
        "request_id", "app_name", "received_at", F.size("attempt_list").cast("int").alias("attempts"),
        F.col("final.status").alias("final_status"), F.col("final.latency_us").alias("final_latency_us"),
        F.col("final.output").alias("final_output"), F.col("final.replied_at").alias("replied_at"))


def peak_open_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most requests each application had open at once on each day, and when: from arrival to the last reply."""
    last = serving.final_replies(_replies(spark, data_dir)).select("request_id", "replied_at")
    rows = distinct_requests(spark, data_dir).select("request_id", "app_name", "received_at").join(last, "request_id")
    return peak_open(rows, "app_name", "received_at", "replied_at")


def request_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency of answered requests per application and day."""
    final = serving.final_replies(_replies(spark, data_dir)).where(F.col("status") == "ok")
    reqs = distinct_requests(spark, data_dir).select("request_id", "app_name", "received_at")
    rows = reqs.join(final.select("request_id", "latency_us"), "request_id")
    q = F.percentile_approx("latency_us", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    agg = rows.groupBy("app_name", utc_date("received_at").alias("day")).agg(
        F.count("*").alias("n_ok"), q.alias("_q"))
    return agg.select("app_name", "day", "n_ok", *[F.get("_q", i).cast("bigint").alias(n)
                                                   for i, n in enumerate(["p50", "p95", "p99"])])


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late requests reach the server after the client sent them, per application, clock skew included."""
    reqs = distinct_requests(spark, data_dir)
    lag = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1000.0)
    rows = reqs.select("app_name", lag.alias("lag_ms"))
    return rows.groupBy("app_name").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("lag_ms").isNull()).alias("n_no_sent"),
        F.count_if(F.col("lag_ms") > 60_000).alias("n_late"),
        F.count_if(F.col("lag_ms") < 0).alias("n_skewed"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.avg("lag_ms").alias("mean_lag_ms"),
    )


def slo_violation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each registered application's requests per day without an in-time answer, by cause."""
    apps = read_table(spark, data_dir, "applications").dropDuplicates(["app_name"]).select("app_name", "slo_micros")
    reqs = distinct_requests(spark, data_dir).select("request_id", "app_name", "received_at").join(
        apps, "app_name", "inner")
    final = serving.final_replies(_replies(spark, data_dir)).select("request_id", "status", "latency_us")
    rows = reqs.join(final, "request_id", "left")
    ok = F.col("status") == "ok"
    in_time = ok & (F.col("latency_us") <= F.col("slo_micros"))
    agg = rows.groupBy("app_name", utc_date("received_at").alias("day")).agg(
        F.count("*").alias("n_requests"),
        F.count_if(in_time).alias("n_in_time"),
        F.count_if(ok & ~F.coalesce(in_time, F.lit(False))).alias("n_slow"),
        F.count_if(F.col("status").isin("error", "timeout")).alias("n_failed"),
        F.count_if(F.col("status").isNull()).alias("n_missing"),
    )
    return agg.withColumn("violation_rate", F.lit(1.0) - F.col("n_in_time") / F.col("n_requests"))


def error_rate_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies by status per served model version and day, with the failure rate."""
    d = serving.distinct_replies(_replies(spark, data_dir))
    agg = d.groupBy("model_name", "model_version", utc_date("replied_at").alias("day")).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") == "error").alias("n_error"),
        F.count_if(F.col("status") == "timeout").alias("n_timeout"),
    )
    return agg.withColumn("failure_rate", (F.col("n_error") + F.col("n_timeout")) / F.col("n"))


def top_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent error messages per served model."""
    d = serving.distinct_replies(_replies(spark, data_dir)).where(F.col("status") == "error")
    counts = d.groupBy("model_name", F.col("output").alias("message")).agg(F.count("*").alias("n"))
    top = ranking.top_k(counts, ["model_name"], [F.desc("n"), F.asc("message")], 5, salt="message")
    return top.select("model_name", "rank", "message", "n")


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that never got any reply record."""
    replied = _replies(spark, data_dir).select("request_id")
    return distinct_requests(spark, data_dir).join(replied, "request_id", "left_anti").select(
        "request_id", "app_name", "received_at")


def served_version_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies served by a model version other than the one the registry made current for the request."""
    expected = route_by_application(spark, data_dir).where(F.col("status") == "routed").select(
        "request_id", "app_name", F.col("model_name").alias("expected_model"),
        F.col("model_version").alias("expected_version"))
    d = serving.distinct_replies(_replies(spark, data_dir)).where(F.col("model_name").isNotNull())
    joined = d.join(expected, "request_id")
    differs = ~(F.col("model_name").eqNullSafe(F.col("expected_model"))
                & F.col("model_version").eqNullSafe(F.col("expected_version")))
    return joined.where(differs).select(
        "request_id", "attempt", "app_name", F.col("model_name").alias("served_model"),
        F.col("model_version").alias("served_version"), "expected_model", "expected_version")


def _ab_first_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = distinct_requests(spark, data_dir).select("request_id", "app_name", "received_at")
    tests = read_table(spark, data_dir, "ab_tests")
    under = routing.ab_assign(reqs, tests).select("request_id", "test_name")
    tests = tests.select("test_name", "ratio_a", "model_a", "version_a", "model_b", "version_b")
    first = serving.distinct_replies(_replies(spark, data_dir)).where(F.col("attempt") == 1).select(
        "request_id", "model_name", "model_version", "status", "latency_us")
    rows = under.join(tests, "test_name").join(first, "request_id", "left")
    is_a = (F.col("model_name") == F.col("model_a")) & (F.col("model_version") == F.col("version_a"))
    is_b = (F.col("model_name") == F.col("model_b")) & (F.col("model_version") == F.col("version_b"))
    return rows.withColumn("served_arm", F.when(F.coalesce(is_a, F.lit(False)), F.lit("A")).when(
        F.coalesce(is_b, F.lit(False)), F.lit("B")))


def ab_observed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each A/B test's configured ratio against the split actually served."""
    rows = _ab_first_replies(spark, data_dir)
    served = rows.groupBy("test_name").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("served_arm") == "A").alias("n_a"),
        F.count_if(F.col("served_arm") == "B").alias("n_b"),
    )
    # A test without requests is reported too.
    tests = read_table(spark, data_dir, "ab_tests").select("test_name", "ratio_a").distinct()
    agg = tests.join(served, "test_name", "left").fillna(0, ["n_requests", "n_a", "n_b"])
    return agg.select(
        "test_name", "ratio_a", "n_requests", "n_a", "n_b",
        (F.col("n_requests") - F.col("n_a") - F.col("n_b")).alias("n_other"),
        F.when(F.col("n_a") + F.col("n_b") > 0, F.col("n_a") / (F.col("n_a") + F.col("n_b")))
        .alias("observed_ratio_a"))


def ab_outcome_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures and latency of the two arms of each A/B test, by the arm that actually served."""
    rows = _ab_first_replies(spark, data_dir).where(F.col("served_arm").isNotNull())
    ok_latency = F.when(F.col("status") == "ok", F.col("latency_us"))
    agg = rows.groupBy("test_name", F.col("served_arm").alias("arm")).agg(
        F.count("*").alias("n"),
        F.avg(F.col("status").isin("error", "timeout").cast("double")).alias("failure_rate"),
        F.avg(ok_latency).alias("mean_latency_us"),
        F.percentile_approx(ok_latency, 0.95, PERCENTILE_ACCURACY).cast("bigint").alias("p95_latency_us"),
    )
    return agg


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clients per application and day (HyperLogLog++, 1% relative error)."""
    reqs = read_table(spark, data_dir, "requests")
    return reqs.groupBy("app_name", utc_date("received_at").alias("day")).agg(
        F.approx_count_distinct("client_id", 0.01).alias("clients"))


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten clients sending the most requests to each application."""
    reqs = distinct_requests(spark, data_dir).where(F.col("client_id").isNotNull())
    counts = reqs.groupBy("app_name", "client_id").agg(F.count("*").alias("n"))
    top = ranking.top_k(counts, ["app_name"], [F.desc("n"), F.asc("client_id")], 10, salt="client_id")
    return top.select("app_name", "rank", "client_id", "n")


# SQL statements of what some of these jobs return, over views named after the tables.
UNANSWERED_REQUESTS_SQL = (
    "SELECT DISTINCT request_id, app_name, received_at FROM requests "
    "WHERE request_id NOT IN (SELECT request_id FROM replies)"
)

INGEST_LAG_REPORT_SQL = (
    "WITH d AS (SELECT DISTINCT request_id, app_name, "
    "(epoch_us(received_at) - epoch_us(sent_at)) / 1000.0 AS lag_ms FROM requests) "
    "SELECT app_name, count(*) AS n_requests, count(*) FILTER (WHERE lag_ms IS NULL) AS n_no_sent, "
    "count(*) FILTER (WHERE lag_ms > 60000) AS n_late, count(*) FILTER (WHERE lag_ms < 0) AS n_skewed, "
    "max(lag_ms) AS max_lag_ms, avg(lag_ms) AS mean_lag_ms FROM d GROUP BY app_name"
)

TOP_CLIENTS_SQL = (
    "WITH c AS (SELECT app_name, client_id, count(DISTINCT request_id) AS n FROM requests "
    "WHERE client_id IS NOT NULL GROUP BY app_name, client_id), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY app_name ORDER BY n DESC, client_id) AS rank FROM c) "
    "SELECT app_name, CAST(rank AS INTEGER) AS rank, client_id, n FROM r WHERE rank <= 10"
)

TOP_ERROR_MESSAGES_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM replies WHERE status = 'error'), "
    "c AS (SELECT model_name, output AS message, count(*) AS n FROM d GROUP BY model_name, output), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY n DESC, message) AS rank FROM c) "
    "SELECT model_name, CAST(rank AS INTEGER) AS rank, message, n FROM r WHERE rank <= 5"
)
