"""Retraining the live classifier, and registering the new version where it does better."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import cleaning, registry, training
from sylva.operators.cleaning import FEATURES
from sylva.operators.forest import load_forests, score_versions
from sylva.sources.storage import job_path, merge_by_key
from sylva.sources.tables import MODEL_VERSIONS, RUNS, read_table

CUTOFF = datetime(2026, 3, 23, tzinfo=timezone.utc)
FINISHED = 3


def live_version(versions: DataFrame, model_name: str, at: datetime) -> int | None:
    """The version of a model that was live at an instant: the latest deployed, then the highest."""
    t = F.lit(at)
    live = registry.current_versions(versions).where(
        (F.col("model_name") == model_name) & (F.col("deployed_at") <= t) & (F.col("stopped_at").isNull() | (F.col("stopped_at") > t)))
    return live.agg(F.max_by("version", F.struct("deployed_at", "version"))).first()[0]


def _accuracy(scored: DataFrame, n: int) -> float | None:
    """Share of ``n`` rows answered right; a row without an answer counts as wrong."""
    return scored.where(F.col("predicted_label") == F.col("truth")).count() / n if n else None


def retrain_and_promote(spark: SparkSession, data_dir: str, model_name: str = "iris-rf", cutoff: datetime = CUTOFF) -> DataFrame:
    """Train the standard forest on specimens from before the cutoff and judge it against the live version on later ones.

    The candidate is saved and its run is logged with the accuracy on the later specimens. If it is better than the
    live version, or there is none, it is registered as the next version, live from the cutoff. Running
    again replaces the same run and version.
    """
    clean = cleaning.clean_labelled(read_table(spark, data_dir, "specimens")).select("specimen_id", "collected_at", *FEATURES, "label")
    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    train = clean.where(F.col("collected_at") < F.lit(cutoff))
    test = clean.where(F.col("collected_at") >= F.lit(cutoff)).withColumnRenamed("label", "truth")
    n_train, n_test = train.count(), test.count()
    candidate = training.fit_recipe(training.unfitted_recipe(FEATURES), train)
    run_id = hashlib.md5(f"{model_name}/{cutoff.isoformat()}".encode()).hexdigest()
    path = job_path(spark, data_dir, "models", f"candidate-{run_id}")
    training.save_model(candidate, path)
    # Without a label column, the candidate also scores classes it has not learned.
    accuracy = _accuracy(candidate.transform(test), n_test)

    versions = read_table(spark, data_dir, "model_versions")
    live, live_accuracy = live_version(versions, model_name, cutoff), None
    if live is not None:
        forests = load_forests(read_table(spark, data_dir, "forest_nodes"), versions, model_name)
        rows = test.withColumns({"model_name": F.lit(model_name), "version": F.lit(live)})
        live_accuracy = _accuracy(score_versions(rows, forests, FEATURES), n_test)
    clean.unpersist()
    promoted = live is None or bool(n_test and accuracy > live_accuracy)
    highest = versions.where(F.col("model_name") == model_name).agg(F.max("version")).first()[0] or 0

    millis = int(cutoff.timestamp() * 1000)
    metrics = [("accuracy", accuracy, 0, millis), ("holdout_error", 1 - accuracy, 0, millis)] if n_test else []
    run = (run_id, 0, f"retrain {model_name}", "retrain_and_promote", "sylva", FINISHED, millis, millis, "active", path,
           [("cutoff", cutoff.isoformat()), ("num_trees", str(training.STANDARD.num_trees)), ("max_depth", str(training.STANDARD.max_depth))], metrics)
    merge_by_key(spark, job_path(spark, data_dir, "tables", "retraining_runs"), spark.createDataFrame([run], RUNS), ["run_id"], "end_time")
    if promoted:
        signature = training.signature(candidate)
        version = (model_name, highest + 1, "forest", "doubles", signature["feature_names"], signature["class_labels"], run_id, path, cutoff, None, cutoff)
        merge_by_key(spark, job_path(spark, data_dir, "tables", "promoted_versions"), spark.createDataFrame([version], MODEL_VERSIONS),
                     list(registry.VERSION_KEY), "updated_at")
    return spark.createDataFrame([(n_train, n_test, live, live_accuracy, accuracy, promoted, highest + 1 if promoted else None)],
                                 "n_train bigint, n_test bigint, live_version int, live_accuracy double, candidate_accuracy double, "
                                 "promoted boolean, new_version int")
