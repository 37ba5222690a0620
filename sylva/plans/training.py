"""Training jobs: fit, evaluate, cross-validate, save and reuse forests on the specimen exports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import cleaning, growing_forest, metrics, sampling, training
from sylva.operators.cleaning import FEATURES
from sylva.operators.growing_forest import GrowingForest, GrowthProfile
from sylva.sources.storage import path_exists, job_path, write_snapshot
from sylva.sources.tables import read_table

STANDARD_MODEL = ("models", "standard_forest")
STANDARD_RECIPE = ("models", "standard_recipe")


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.typed_specimens(read_table(spark, data_dir, "specimens"))


def _labelled(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNull()).select("specimen_id", *FEATURES, "label")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(_typed(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def _one_row(spark: SparkSession, schema: str, values: tuple) -> DataFrame:
    return spark.createDataFrame([values], schema)


def train_evaluate_save_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the specimens, train the standard forest on a 70/30 split, report holdout error, save model and recipe.

    Rows that fail a cast or lack a label go to a quarantine table with their reason.
    """
    typed = _typed(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    write_snapshot(spark, job_path(spark, data_dir, "tables", "training_quarantine"),
                   typed.where(F.col("reason").isNotNull()).select("specimen_id", "reason"))
    clean = _labelled(typed)
    pipe = training.recipe(clean, FEATURES)
    split = sampling.split_weighted(clean, "specimen_id", (0.7, 0.3), seed=42).persist(StorageLevel.MEMORY_AND_DISK)
    model = pipe.fit(split.where(F.col("split") == "train"))
    training.save_model(model, job_path(spark, data_dir, *STANDARD_MODEL))
    training.unfitted_recipe(FEATURES).write().overwrite().save(job_path(spark, data_dir, *STANDARD_RECIPE))
    test = model.transform(split.where(F.col("split") == "test"))
    acc = metrics.accuracy(test).first()
    sizes = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count("*").alias("n")).collect()}
    n_train, n_test = sizes.get("train", 0), sizes.get("test", 0)
    labels = training.signature(model)["class_labels"]
    accuracy = acc["accuracy"] if acc["accuracy"] is not None else 0.0
    split.unpersist()
    typed.unpersist()
    return _one_row(spark, "n_clean bigint, n_train bigint, n_test bigint, num_classes int, num_trees int, "
                           "holdout_accuracy double, holdout_error double",
                    (n_train + n_test, n_train, n_test, len(labels), training.forest_stage(model).getNumTrees,
                     float(accuracy), float(1.0 - accuracy)))


def _standard_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    path = job_path(spark, data_dir, *STANDARD_MODEL)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no saved model at {path}: run train_evaluate_save_forest first")
    return PipelineModel.load(path)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved standard model, score every typed specimen (labelled or not), write the scored table.

    The whole-table error over labelled rows (training rows included, so not
    a holdout figure) is written beside the scored table.
    """
    model = _standard_model(spark, data_dir)
    rows = cleaning.featured_specimens(read_table(spark, data_dir, "specimens")).select(
        "specimen_id", *FEATURES, F.col("label").alias("_label"))
    # Without a label column the fitted label indexer is skipped, so unlabelled rows score too.
    out = training.scored(model, rows).select(
        "specimen_id", F.col("_label").alias("label"), "probability", "predicted_label")
    table = write_snapshot(spark, job_path(spark, data_dir, "tables", "scored_specimens"), out)
    labelled = table.where(F.col("label").isNotNull())
    report = metrics.accuracy(labelled).select("n", "error")
    report.coalesce(1).write.mode("overwrite").json(job_path(spark, data_dir, "reports", "scored_specimens_error"))
    return table


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard forest on all clean labelled specimens; size and depth of each fitted tree."""
    clean = _clean(spark, data_dir)
    model = training.fit_recipe(training.unfitted_recipe(FEATURES), clean)
    training.save_model(model, job_path(spark, data_dir, "models", "full_standard_forest"))
    clean.unpersist()
    stats = training.tree_stats(training.forest_stage(model))
    return spark.createDataFrame(stats, "tree_id int, tree_weight double, num_nodes int, depth int")


def train_staged_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five-stage model in one go on all clean rows and apply it to them."""
    clean = _clean(spark, data_dir)
    model = training.fit_recipe(training.unfitted_recipe(FEATURES), clean)
    return model.transform(clean).select("specimen_id", "label", "predicted_label")


def refit_saved_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training recipe, load it back as a later job would, fit it on the clean rows and score them."""
    clean = _clean(spark, data_dir)
    path = job_path(spark, data_dir, "models", "refit_recipe")
    training.unfitted_recipe(FEATURES).write().overwrite().save(path)
    model = training.fit_recipe(Pipeline.load(path), clean)
    return model.transform(clean).select("specimen_id", "label", "predicted_label")


def train_shallow_forest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shallow forest on an exact seeded 33% holdout; per-class precision, recall and F1."""
    clean = _clean(spark, data_dir)
    split = sampling.exact_holdout(clean, "specimen_id", 0.33, seed=42).persist(StorageLevel.MEMORY_AND_DISK)
    pipe = training.recipe(clean, FEATURES, profile=training.SHALLOW)
    model = pipe.fit(split.where(F.col("split") == "train"))
    training.save_model(model, job_path(spark, data_dir, "models", "shallow_forest"))
    test = model.transform(split.where(F.col("split") == "test"))
    return metrics.classification_report(test)


def kfold_cross_validation(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Accuracy of the standard forest on each of 5 folds, trained on the other four."""
    clean = _clean(spark, data_dir)
    folded = sampling.kfold(clean, "specimen_id", k, seed=42).persist(StorageLevel.MEMORY_AND_DISK)
    pipe = training.recipe(clean, FEATURES)
    rows = []
    for fold in range(k):
        model = pipe.fit(folded.where(F.col("fold") != fold))
        acc = metrics.accuracy(model.transform(folded.where(F.col("fold") == fold))).first()
        rows.append((fold, acc["n"], float(acc["accuracy"] or 0.0)))
    folded.unpersist()
    return spark.createDataFrame(rows, "fold int, n_test bigint, accuracy double")


def grid_search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest size and depth chosen by 3-fold cross-validated accuracy; the best setting is refitted and saved.

    Settings are listed fewer trees first, then smaller depth, so the first
    best mean accuracy breaks ties that way.
    """
    clean = _clean(spark, data_dir)
    folded = sampling.kfold(clean, "specimen_id", 3, seed=11).persist(StorageLevel.MEMORY_AND_DISK)
    pipe = training.recipe(clean, FEATURES)
    rf = pipe.getStages()[3]
    grid = ParamGridBuilder().addGrid(rf.numTrees, [10, 20]).addGrid(rf.maxDepth, [2, 5]).build()
    grid = sorted(grid, key=lambda m: (m[rf.numTrees], m[rf.maxDepth]))
    evaluator = MulticlassClassificationEvaluator(labelCol="label_index", predictionCol="prediction",
                                                  metricName="accuracy")
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=evaluator, foldCol="fold",
                        parallelism=4)
    fitted = cv.fit(folded)
    fitted.bestModel.write().overwrite().save(job_path(spark, data_dir, "models", "grid_best_forest"))
    scores = list(fitted.avgMetrics)
    best = max(range(len(scores)), key=lambda i: (scores[i], -i))
    rows = [(m[rf.numTrees], m[rf.maxDepth], float(s), i == best) for i, (m, s) in enumerate(zip(grid, scores))]
    folded.unpersist()
    return spark.createDataFrame(rows, "num_trees int, max_depth int, mean_accuracy double, is_best boolean")


def train_budgeted_forest_curve(spark: SparkSession, data_dir: str, steps: int = 500, size: int = 10,
                                max_nodes: int = 100) -> DataFrame:
    """A node-budgeted forest grown from sampled mini-batches, with loss and batch accuracy along the way.

    The forest learns every batch once, those between two reports together, and keeps its splits.
    """
    clean = _clean(spark, data_dir)
    split = sampling.exact_holdout(clean, "specimen_id", 0.33, seed=42).persist(StorageLevel.MEMORY_AND_DISK)
    pool = split.where(F.col("split") == "train")
    draws = sampling.sample_batches(pool.select("specimen_id"), "specimen_id", steps, size, seed=7)
    batches = draws.join(pool, "specimen_id").withColumn("draw", F.concat_ws("/", "step", "slot")).persist(
        StorageLevel.MEMORY_AND_DISK)
    forest = GrowingForest(FEATURES, growing_forest.cut_points(pool, FEATURES), GrowthProfile(max_nodes=max_nodes))
    rows, learned = [], 0
    for step in [1, *range(50, steps + 1, 50)]:
        growing_forest.learn(forest, batches.where(F.col("step").between(learned + 1, step)), key="draw")
        report = growing_forest.measure(forest, batches.where(F.col("step") == step), key="draw")
        rows.append((step, report["loss"], report["accuracy"], forest.mean_nodes, None))
        learned = step
    test = growing_forest.measure(forest, split.where(F.col("split") == "test"), key="specimen_id")
    rows[-1] = (*rows[-1][:4], test["accuracy"])
    write_snapshot(spark, job_path(spark, data_dir, "models", "budgeted_forest_nodes"),
                   growing_forest.node_table(spark, forest, "budgeted", 1))
    write_snapshot(spark, job_path(spark, data_dir, "models", "budgeted_forest_state"),
                   _one_row(spark, "state string", (growing_forest.to_text(forest),)))
    for df in (batches, split, clean):
        df.unpersist()
    return spark.createDataFrame(rows, "step int, loss double, batch_accuracy double, mean_nodes double, "
                                       "test_accuracy double")
