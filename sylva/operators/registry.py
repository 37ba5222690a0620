"""Model registry: the current state of each model version.

The registry is a log: a version is logged again when it is stopped, and a
row can be delivered twice. The current state of a version is its row with
the latest ``updated_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION_KEY = ("model_name", "version")


def current_versions(model_versions: DataFrame) -> DataFrame:
    """One row per (model_name, version): the logged row with the latest ``updated_at``."""
    cols = [c for c in model_versions.columns if c not in VERSION_KEY]
    return (
        model_versions.groupBy(*VERSION_KEY)
        .agg(F.max_by(F.struct(*cols), "updated_at").alias("_s"))
        .select(*VERSION_KEY, "_s.*")
    )


def registry_table(model_versions: DataFrame) -> DataFrame:
    """The current registry with ``is_live`` (not stopped)."""
    return current_versions(model_versions).select(
        "model_name", "version", "kind", "feature_names", "class_labels", "run_id",
        "deployed_at", "stopped_at", "updated_at", F.col("stopped_at").isNull().alias("is_live"),
    )
