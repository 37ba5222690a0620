"""Training forests with Spark ML, and the recipes and models around them.

The standard recipe has five stages: assemble the features in a declared
order, index labels (most frequent first), index vector slots with few
distinct values as categories, a random forest, and a map from class index
back to label. Where rows are split, label and slot indexes are learned on all
clean rows first, so every label is known to every fold. A saved recipe has
learned nothing, so that a later job can fit it on rows with new labels. Each
saved model has a signature file with its ordered feature names and class labels.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ForestProfile:
    num_trees: int = 10
    max_depth: int = 5
    max_bins: int = 32
    impurity: str = "gini"
    feature_subset: str = "auto"
    subsampling_rate: float = 1.0
    bootstrap: bool = True
    min_instances_per_node: int = 1
    min_info_gain: float = 0.0
    seed: int = 207336481


STANDARD = ForestProfile()
SHALLOW = ForestProfile(max_depth=2, feature_subset="sqrt", seed=0)


def forest(profile: ForestProfile = STANDARD, features: str = "features_vec", label: str = "label_index"
           ) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=features, labelCol=label, predictionCol="prediction",
        numTrees=profile.num_trees, maxDepth=profile.max_depth, maxBins=profile.max_bins,
        impurity=profile.impurity, featureSubsetStrategy=profile.feature_subset,
        subsamplingRate=profile.subsampling_rate, bootstrap=profile.bootstrap,
        minInstancesPerNode=profile.min_instances_per_node, minInfoGain=profile.min_info_gain,
        seed=profile.seed,
    )


def fit_indexers(df: DataFrame, features: Sequence[str], label: str = "label", max_categories: int = 4):
    """Assembler plus label and slot indexers fitted on ``df`` (all clean rows)."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features_vec", handleInvalid="error")
    labels = StringIndexer(inputCol=label, outputCol="label_index", stringOrderType="frequencyDesc",
                           handleInvalid="error").fit(df)
    slots = VectorIndexer(inputCol="features_vec", outputCol="features_idx", maxCategories=max_categories,
                          handleInvalid="keep").fit(assembler.transform(df))
    return assembler, labels, slots


def recipe(df: DataFrame, features: Sequence[str], label: str = "label",
           profile: ForestProfile = STANDARD) -> Pipeline:
    """The five-stage recipe with indexers learned on ``df`` and an unfitted forest."""
    assembler, labels, slots = fit_indexers(df, features, label)
    rf = forest(profile, features="features_idx")
    back = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels.labels)
    return Pipeline(stages=[assembler, labels, slots, rf, back])


def unfitted_recipe(features: Sequence[str], label: str = "label", profile: ForestProfile = STANDARD) -> Pipeline:
    """The five stages with nothing learned yet: ``fit_recipe`` fits them on rows with any labels."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features_vec", handleInvalid="error")
    indexer = StringIndexer(inputCol=label, outputCol="label_index", stringOrderType="frequencyDesc",
                            handleInvalid="error")
    slots = VectorIndexer(inputCol="features_vec", outputCol="features_idx", maxCategories=4, handleInvalid="keep")
    back = IndexToString(inputCol="prediction", outputCol="predicted_label")
    return Pipeline(stages=[assembler, indexer, slots, forest(profile, features="features_idx"), back])


def fit_recipe(pipe: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit an unfitted recipe; its last stage then names the classes found in ``rows``.

    The stages are copies. A fitted forest of two classes holds on to its session, which cannot be sent
    to executors once a query of that session has been observed; a copy does not.
    """
    model = pipe.fit(rows)
    *stages, back = (stage.copy() for stage in model.stages)
    return PipelineModel([*stages, back.setLabels(signature(model)["class_labels"])])


def signature(model: PipelineModel) -> dict:
    """Ordered feature names and class labels of a fitted five-stage model."""
    assembler = model.stages[0]
    labels = next(s for s in model.stages if hasattr(s, "labels") and not isinstance(s, IndexToString)).labels
    return {"feature_names": list(assembler.getInputCols()), "class_labels": list(labels)}


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted model with overwrite, and its signature beside it as JSON."""
    model.write().overwrite().save(path)
    session = SparkSession.getActiveSession()
    session.createDataFrame([(json.dumps(signature(model)),)], "signature string").coalesce(1).write.mode(
        "overwrite").text(f"{path}_signature")


def forest_stage(model: PipelineModel) -> RandomForestClassificationModel:
    return next(s for s in model.stages if isinstance(s, RandomForestClassificationModel))


def scored(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted model; ``probability`` comes back as ``array<double>``."""
    out = model.transform(df)
    return out.withColumn("probability", vector_to_array("probability"))


def tree_stats(model: RandomForestClassificationModel) -> list[tuple[int, float, int, int]]:
    """(tree_id, weight, num_nodes, depth) of each fitted tree."""
    return [(i, float(w), t.numNodes, t.depth) for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))]
