"""Models, recipes and tables that a later job picks up."""

from datetime import datetime

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from sylva.operators import training
from sylva.operators.cleaning import FEATURES
from sylva.plans.training import score_with_saved_model, train_evaluate_save_forest
from sylva.sources.storage import OUTPUT_SETTING, latest_snapshot, merge_by_key


@pytest.fixture()
def output_folder(spark, scratch):
    spark.conf.set(OUTPUT_SETTING, scratch)
    yield scratch
    spark.conf.unset(OUTPUT_SETTING)


def test_scoring_needs_a_saved_model_and_finds_it_later(spark, small_dir, output_folder):
    with pytest.raises(FileNotFoundError):
        score_with_saved_model(spark, small_dir)
    train_evaluate_save_forest(spark, small_dir)
    spark.sparkContext.setCheckpointDir(f"{output_folder}/another-checkpoint-folder")
    assert not score_with_saved_model(spark, small_dir).isEmpty()


def test_saved_recipe_learns_labels_that_it_never_saw(spark, scratch):
    training.unfitted_recipe(FEATURES).write().save(f"{scratch}/recipe")
    rows = [(i, *[float(i % 3 * 10 + i % 7)] * 4, ("reed", "moss", "fern")[i % 3]) for i in range(90)]
    table = spark.createDataFrame(rows, f"specimen_id long, {', '.join(f'{f} double' for f in FEATURES)}, label string")
    model = training.fit_recipe(Pipeline.load(f"{scratch}/recipe"), table)
    assert model.transform(table).where("label <> predicted_label").isEmpty()
    # A value that no training row had in a slot of few values is no error.
    odd = table.limit(1).withColumn(FEATURES[0], F.lit(99.0))
    assert model.transform(odd).count() == 1


def test_merge_writes_only_what_changes(spark, scratch):
    old = spark.createDataFrame([(k, "old", 1) for k in range(50)] + [(None, "no key", 1)], "k long, v string, t long")
    merge_by_key(spark, scratch, old, ["k"], "t")
    merge_by_key(spark, scratch, old, ["k"], "t")
    assert spark.read.parquet(latest_snapshot(spark, scratch)).isEmpty()
    new = spark.createDataFrame([(7, "new", 2), (8, "older", 0), (99, "first", 1)], "k long, v string, t long")
    table = {r.k: r.v for r in merge_by_key(spark, scratch, new, ["k"], "t").collect()}
    assert spark.read.parquet(latest_snapshot(spark, scratch)).count() == 2
    assert table == {**{k: "old" for k in range(50)}, None: "no key", 7: "new", 99: "first"}
