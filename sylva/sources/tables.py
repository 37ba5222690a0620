"""Declared schemas and readers for the tables the jobs consume.

Jobs read with a declared schema rather than trusting the files: a column
whose type drifts fails at the reader instead of deep inside a job, and the
scan can prune columns and push filters down to Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()

SPECIMENS = T.StructType([
    T.StructField("specimen_id", _L), T.StructField("site", _S), T.StructField("collected_at", _TS),
    T.StructField("sepal_length", _S), T.StructField("sepal_width", _S),
    T.StructField("petal_length", _S), T.StructField("petal_width", _S),
    T.StructField("species", _S), T.StructField("notes", _S),
])

REQUESTS = T.StructType([
    T.StructField("request_id", _L), T.StructField("app_name", _S), T.StructField("client_id", _S),
    T.StructField("sent_at", _TS), T.StructField("received_at", _TS),
    T.StructField("content_type", _S), T.StructField("body", _S),
])

REPLIES = T.StructType([
    T.StructField("request_id", _L), T.StructField("attempt", _I), T.StructField("model_name", _S),
    T.StructField("model_version", _I), T.StructField("replied_at", _TS), T.StructField("latency_us", _L),
    T.StructField("status", _S), T.StructField("output", _S),
])

APPLICATIONS = T.StructType([
    T.StructField("app_name", _S), T.StructField("input_type", _S), T.StructField("default_output", _S),
    T.StructField("slo_micros", _L), T.StructField("registered_at", _TS), T.StructField("deleted_at", _TS),
])

APP_LINKS = T.StructType([
    T.StructField("app_name", _S), T.StructField("model_name", _S),
    T.StructField("linked_at", _TS), T.StructField("unlinked_at", _TS),
])

MODEL_VERSIONS = T.StructType([
    T.StructField("model_name", _S), T.StructField("version", _I), T.StructField("kind", _S),
    T.StructField("input_type", _S), T.StructField("feature_names", T.ArrayType(_S)),
    T.StructField("class_labels", T.ArrayType(_S)), T.StructField("run_id", _S),
    T.StructField("model_uri", _S), T.StructField("deployed_at", _TS), T.StructField("stopped_at", _TS),
    T.StructField("updated_at", _TS),
])

AB_TESTS = T.StructType([
    T.StructField("test_name", _S), T.StructField("app_name", _S),
    T.StructField("model_a", _S), T.StructField("version_a", _I),
    T.StructField("model_b", _S), T.StructField("version_b", _I),
    T.StructField("ratio_a", _D), T.StructField("started_at", _TS), T.StructField("ended_at", _TS),
])

FOREST_NODES = T.StructType([
    T.StructField("model_name", _S), T.StructField("version", _I), T.StructField("tree_id", _I),
    T.StructField("tree_weight", _D), T.StructField("node_id", _I), T.StructField("feature", _I),
    T.StructField("threshold", _D), T.StructField("left_id", _I), T.StructField("right_id", _I),
    T.StructField("class_counts", T.ArrayType(_D)), T.StructField("gain", _D),
])

RUNS = T.StructType([
    T.StructField("run_id", _S), T.StructField("experiment_id", _L), T.StructField("run_name", _S),
    T.StructField("source_name", _S), T.StructField("user_name", _S), T.StructField("status", _I),
    T.StructField("start_time", _L), T.StructField("end_time", _L), T.StructField("lifecycle_stage", _S),
    T.StructField("artifact_uri", _S),
    T.StructField("params", T.ArrayType(T.StructType([
        T.StructField("key", _S), T.StructField("value", _S)]))),
    T.StructField("metrics", T.ArrayType(T.StructType([
        T.StructField("key", _S), T.StructField("value", _D),
        T.StructField("step", _L), T.StructField("ts", _L)]))),
])

SCHEMAS: dict[str, T.StructType] = {
    "specimens": SPECIMENS,
    "requests": REQUESTS,
    "replies": REPLIES,
    "applications": APPLICATIONS,
    "app_links": APP_LINKS,
    "model_versions": MODEL_VERSIONS,
    "ab_tests": AB_TESTS,
    "forest_nodes": FOREST_NODES,
    "runs": RUNS,
}

# Registries hold configuration, not traffic: they stay small whatever the
# data volume. Joins against them broadcast only after this bound is checked.
REGISTRY_TABLES = ("applications", "app_links", "model_versions", "ab_tests", "forest_nodes")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a data set folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
