"""Jobs over the forest node table and the model registry: scoring, evaluation, reports, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import cleaning, forest_tables, metrics, registry
from sylva.operators.forest import VERSION_KEY, explain_forest, load_forest, load_forests, score_forest, score_versions
from sylva.operators.portable import export_forests, load_exported_forests
from sylva.sources.storage import merge_by_key, job_path, write_snapshot
from sylva.sources.tables import read_table

SCORED = ("votes", "probability", "prediction", "predicted_label")


def _forest(spark: SparkSession, data_dir: str, name: str, version: int) -> DataFrame:
    return load_forest(read_table(spark, data_dir, "forest_nodes"), read_table(spark, data_dir, "model_versions"),
                       name, version)


def _featured(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.featured_specimens(read_table(spark, data_dir, "specimens"))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_labelled(read_table(spark, data_dir, "specimens"))


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes, probabilities, class index and class name from iris-rf version 2 for every typed specimen."""
    scored = score_forest(_featured(spark, data_dir), _forest(spark, data_dir, "iris-rf", 2), cleaning.FEATURES)
    return scored.select("specimen_id", "label", *SCORED)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each measurement added to the votes for a specimen's predicted class under iris-rf version 2, or took from them."""
    forest = load_forest(read_table(spark, data_dir, "forest_nodes"), read_table(spark, data_dir, "model_versions"),
                         "iris-rf", 2, split_votes=True)
    explained = explain_forest(_featured(spark, data_dir), forest, cleaning.FEATURES)
    return explained.select("specimen_id", F.inline("credits"), "predicted_label", "base_votes", "class_votes").select(
        "specimen_id", "feature", "predicted_label", "contribution", "base_votes", "class_votes")


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """One probability per class and specimen from iris-shallow version 1, in long form."""
    forest = _forest(spark, data_dir, "iris-shallow", 1)
    scored = score_forest(_featured(spark, data_dir), forest, cleaning.FEATURES)
    long = scored.select("specimen_id", "class_labels", F.posexplode("probability").alias("class_index", "probability"))
    return long.select(
        "specimen_id", F.get("class_labels", F.col("class_index")).alias("class_label"),
        F.col("class_index").cast("int").alias("class_index"), "probability")


def _evaluated(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_forest(_clean(spark, data_dir), _forest(spark, data_dir, "iris-rf", 3), cleaning.FEATURES)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean labelled specimens iris-rf version 3 classifies correctly."""
    return metrics.accuracy(_evaluated(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean labelled specimens by true and predicted label under iris-rf version 3."""
    return metrics.confusion_matrix(_evaluated(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class under iris-rf version 3, with averages."""
    return metrics.classification_report(_evaluated(spark, data_dir))


def argmax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The majority class index of every leaf of every forest."""
    return forest_tables.leaf_classes(read_table(spark, data_dir, "forest_nodes"))


def index_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leaf's majority class named through its own version's label order."""
    return forest_tables.leaf_labels(read_table(spark, data_dir, "forest_nodes"),
                                     read_table(spark, data_dir, "model_versions"))


def describe_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tree of each forest as a row: weight, size, leaves, depth and root split."""
    return forest_tables.describe_forest(read_table(spark, data_dir, "forest_nodes"),
                                         read_table(spark, data_dir, "model_versions"))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised impurity decrease per feature for every forest version."""
    return forest_tables.feature_importances(read_table(spark, data_dir, "forest_nodes"),
                                             read_table(spark, data_dir, "model_versions"))


def export_portable_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forest version as plain files: one rule per leaf plus the signature."""
    out = job_path(spark, data_dir, "portable_forests")
    return export_forests(read_table(spark, data_dir, "forest_nodes"),
                          read_table(spark, data_dir, "model_versions"), out)


def score_portable_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed specimen scored by every forest version, from the exported plain files alone."""
    out = job_path(spark, data_dir, "portable_forests")
    export_forests(read_table(spark, data_dir, "forest_nodes"), read_table(spark, data_dir, "model_versions"), out)
    forests = load_exported_forests(spark, out)
    rows = _featured(spark, data_dir).select("specimen_id", *cleaning.FEATURES)
    versions = [F.struct(F.lit(r.model_name).alias("model_name"), F.lit(r.version).alias("version"))
                for r in forests.select(*VERSION_KEY).collect()]
    each = F.explode(F.array(*versions).cast("array<struct<model_name:string,version:int>>"))
    scored = score_versions(rows.select("*", each.alias("v")).select("v.*", *rows.columns), forests, cleaning.FEATURES)
    return scored.select("specimen_id", *VERSION_KEY, *SCORED)


def score_logged_run(spark: SparkSession, data_dir: str, model_name: str = "iris-rf", version: int = 3) -> DataFrame:
    """Typed specimens scored by the model logged under a run id, each answer stamped with that run."""
    versions = read_table(spark, data_dir, "model_versions")
    current = registry.current_versions(versions).where(
        (F.col("model_name") == model_name) & (F.col("version") == version)).select("run_id").first()
    if current is None or current.run_id is None:
        raise ValueError(f"{model_name} version {version} names no run")
    run_id = current.run_id
    run = read_table(spark, data_dir, "runs").where(F.col("run_id") == run_id).select(
        "status", "experiment_id").first()
    if run is None:
        raise ValueError(f"run {run_id} is not logged")
    if run.status != 3:
        raise ValueError(f"run {run_id} is not finished (status {run.status})")
    forest = load_forest(read_table(spark, data_dir, "forest_nodes"), versions, model_name, version)
    scored = score_forest(_featured(spark, data_dir), forest, cleaning.FEATURES)
    return scored.select("specimen_id", F.lit(run_id).alias("run_id"),
                         F.lit(run.experiment_id).cast("bigint").alias("experiment_id"),
                         "votes", "probability", "predicted_label")


def shadow_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request rows scored by the live (v2) and next (v3) iris-rf versions: counts of each answer pair."""
    from sylva.plans.requests import bound_rows

    nodes, versions = read_table(spark, data_dir, "forest_nodes"), read_table(spark, data_dir, "model_versions")
    rows = bound_rows(spark, data_dir).select(*cleaning.FEATURES)
    for version in (2, 3):
        scored = score_forest(rows, load_forest(nodes, versions, "iris-rf", version), cleaning.FEATURES, labels_only=True)
        rows = scored.select(*rows.columns, F.col("predicted_label").alias(f"label_v{version}"))
    return rows.groupBy("label_v2", "label_v3").agg(F.count("*").alias("n"))


def predict_unlabelled_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label specimens that arrived without a species with the iris-rf version live when each was collected."""
    nodes, versions = read_table(spark, data_dir, "forest_nodes"), read_table(spark, data_dir, "model_versions")
    current = registry.current_versions(versions).where(
        (F.col("model_name") == "iris-rf") & (F.col("kind") == "forest")).select(
        "version", "deployed_at", "stopped_at").collect()
    rows = _featured(spark, data_dir).where(F.col("label").isNull())
    t = F.col("collected_at")
    chosen = F.lit(None).cast("int")
    # Latest deployment first, so the first live match wins.
    for r in sorted(current, key=lambda r: (r.deployed_at, r.version)):
        live = (F.lit(r.deployed_at) <= t) & (F.lit(r.stopped_at).isNull() | (F.lit(r.stopped_at) > t))
        if r.stopped_at is None:
            live = F.lit(r.deployed_at) <= t
        chosen = F.when(live, F.lit(r.version)).otherwise(chosen)
    rows = rows.withColumns({"model_name": F.lit("iris-rf"), "version": chosen})
    scored = score_versions(rows, load_forests(nodes, versions, "iris-rf"), cleaning.FEATURES)
    predictions = scored.select("specimen_id", F.col("version").alias("model_version"), "predicted_label",
                                F.array_max("probability").alias("confidence"))
    return write_snapshot(spark, job_path(spark, data_dir, "tables", "unlabelled_predictions"), predictions)


def upsert_model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the model version log into the current registry table, one row per version."""
    log = read_table(spark, data_dir, "model_versions").drop("input_type", "model_uri")
    merged = merge_by_key(spark, job_path(spark, data_dir, "tables", "model_registry"), log,
                          ["model_name", "version"], "updated_at")
    return merged.select("model_name", "version", "kind", "feature_names", "class_labels", "run_id",
                         "deployed_at", "stopped_at", "updated_at", F.col("stopped_at").isNull().alias("is_live"))


def model_run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forest version linked to its training run: status, experiment, holdout error, deploy order."""
    current = registry.current_versions(read_table(spark, data_dir, "model_versions")).where(
        F.col("kind") == "forest")
    runs = read_table(spark, data_dir, "runs")
    # Keep only runs the registry names before the outer join, so the large side shrinks first.
    runs = runs.join(current.select("run_id"), "run_id", "left_semi")
    holdout = F.max_by(F.col("m.value"), F.col("m.step"))
    metric = runs.select("run_id", F.explode("metrics").alias("m")).where(F.col("m.key") == "holdout_error")
    errors = metric.groupBy("run_id").agg(holdout.alias("holdout_error"))
    runs = runs.select("run_id", "status", "experiment_id", "end_time").join(errors, "run_id", "left")
    joined = current.join(runs.withColumn("_found", F.lit(True)), "run_id", "left")
    ended = F.timestamp_millis(F.col("end_time"))
    return joined.select(
        "model_name", "version", "run_id", F.coalesce("_found", F.lit(False)).alias("run_found"),
        F.col("status").alias("run_status"), "experiment_id", "holdout_error",
        F.when(F.col("end_time").isNotNull(), F.col("deployed_at") >= ended).alias("deployed_after_run"),
    )


# SQL statements of what some of these jobs return, over views named after the tables.
ARGMAX_CLASS_SQL = (
    "SELECT DISTINCT model_name, version, tree_id, node_id, "
    "CAST(CASE WHEN len(class_counts) > 0 THEN list_position(class_counts, list_max(class_counts)) - 1 END "
    "AS INTEGER) AS class_index FROM forest_nodes WHERE feature IS NULL"
)
