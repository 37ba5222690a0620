"""Jobs over the training-run log: leaderboards, durations, parameters and training curves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.text import parse_decimal
from sylva.sources.tables import read_table

FINISHED = 3


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runs")


def _metric(runs: DataFrame, key: str) -> DataFrame:
    """``(run_id, value)``: the metric's value at its largest logged step."""
    m = runs.select("run_id", F.explode("metrics").alias("m")).where(F.col("m.key") == key)
    return m.groupBy("run_id").agg(F.max_by(F.col("m.value"), F.col("m.step")).alias("value"))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best finished, active run of each experiment by holdout error."""
    runs = _runs(spark, data_dir).where((F.col("status") == FINISHED) & (F.col("lifecycle_stage") == "active"))
    cands = runs.select("run_id", "experiment_id", "start_time").join(_metric(runs, "holdout_error"), "run_id")
    best = F.min_by(F.struct("run_id", F.col("value").alias("holdout_error")),
                    F.struct("value", "start_time", "run_id"))
    return cands.groupBy("experiment_id").agg(best.alias("_b"), F.count("*").alias("n_candidates")).select(
        "experiment_id", "_b.run_id", "_b.holdout_error", "n_candidates")


def run_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per experiment and status: counts, deleted and open runs, durations."""
    runs = _runs(spark, data_dir)
    duration = F.col("end_time") - F.col("start_time")
    return runs.groupBy("experiment_id", "status").agg(
        F.count("*").alias("n_runs"),
        F.count_if(F.col("lifecycle_stage") == "deleted").alias("n_deleted"),
        F.count_if(F.col("end_time").isNull()).alias("n_open"),
        F.avg(duration).alias("mean_duration_ms"),
        F.max(duration).alias("max_duration_ms"),
    )


def _param(key: str) -> Column:
    return F.get(F.filter("params", lambda p: p["key"] == key), 0)["value"]


def _integer(text: Column, type_: str) -> Column:
    return F.when(F.trim(text).rlike(r"^[+-]?[0-9]+$"), F.trim(text).try_cast(type_))


def run_params_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's parameter list as typed columns; text that is not a number of the type becomes null."""
    runs = _runs(spark, data_dir)
    return runs.select(
        "run_id",
        _param("profile").alias("profile"),
        _integer(_param("num_trees"), "int").alias("num_trees"),
        _integer(_param("max_depth"), "int").alias("max_depth"),
        _integer(_param("seed"), "bigint").alias("seed"),
        parse_decimal(_param("test_size")).alias("test_size"),
        F.size(F.array_distinct(F.transform("params", lambda p: p["key"]))).cast("int").alias("n_keys"),
    )


def run_training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and batch-accuracy curve of every run that logged one, with impossible losses flagged."""
    runs = _runs(spark, data_dir)
    m = runs.select("run_id", F.explode("metrics").alias("m")).where(
        F.col("m.key").isin("loss", "batch_accuracy")).select(
        "run_id", F.col("m.key").alias("key"), F.col("m.value").alias("value"), F.col("m.step").alias("step"),
        F.col("m.ts").alias("ts")).dropDuplicates()
    curve = m.groupBy("run_id", "step").agg(
        F.max_by(F.when(F.col("key") == "loss", F.col("value")), F.when(F.col("key") == "loss", F.col("ts")))
        .alias("loss"),
        F.max_by(F.when(F.col("key") == "batch_accuracy", F.col("value")),
                 F.when(F.col("key") == "batch_accuracy", F.col("ts"))).alias("batch_accuracy"),
    )
    return curve.select("run_id", "step", "loss", "batch_accuracy", (F.col("loss") < 0).alias("bad_loss"))


# SQL statements of what some of these jobs return, over views named after the tables.
RUN_DURATION_STATS_SQL = (
    "SELECT experiment_id, status, count(*) AS n_runs, "
    "count(*) FILTER (WHERE lifecycle_stage = 'deleted') AS n_deleted, "
    "count(*) FILTER (WHERE end_time IS NULL) AS n_open, avg(end_time - start_time) AS mean_duration_ms, "
    "max(end_time - start_time) AS max_duration_ms FROM runs GROUP BY experiment_id, status"
)
