"""Whole matrices scored with packed forests. The forests are made up for the tests."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylva.operators import forest
from sylva.operators.joins import one_per_key
from sylva.sources.tables import FOREST_NODES, MODEL_VERSIONS

START = datetime(2026, 3, 2)


@pytest.fixture()
def forests(spark):
    versions = [(m, 1, "forest", "doubles", names, ["low", "high"], None, "", START, None, START) for m, names in (("one", ["a", "b"]), ("two", ["b", "a"]))]
    # Both test their first feature.
    nodes = [(m, 1, tree, weight, k, *split, counts, None) for m in ("one", "two") for tree, weight in ((0, 0.75), (1, 0.5))
             for k, split, counts in ((0, (0, 1.5, 1, 2), [4.0, 4.0]), (1, (None, None, None, None), [3.0, 1.0]), (2, (None, None, None, None), [0.0, 4.0]))]
    return forest.load_forests(spark.createDataFrame(nodes, FOREST_NODES), spark.createDataFrame(versions, MODEL_VERSIONS))


@pytest.mark.parametrize("most", [forest.WORKER_MAX_NODES, 0])
def test_votes_keep_rows_in_order(spark, forests, monkeypatch, most):
    monkeypatch.setattr(forest, "WORKER_MAX_NODES", most)
    low, high = [0.9375, 0.3125], [0.0, 1.25]
    rows = [(1, "one", [[1.0, 9.0], [2.0, 0.0], [1.5, None]]), (2, "two", [[9.0, 1.0], [0.0, 2.0]]), (3, "one", None), (4, "two", []),
            (5, "one", [[None, 1.0], [float("nan"), 1.0], []]), (6, "two", [[1.0]]), (7, "one", [[0.0]])]
    df = spark.createDataFrame(rows, "id int, model_name string, matrix array<array<double>>").coalesce(1).withColumn("version", F.lit(1))
    places = forest.feature_order(["a", "b"])
    df = df.join(forests, forest.VERSION_KEY)
    got = {r.id: r.votes for r in df.select("id", "model_name", "version", "matrix", "trees", "num_classes", places.alias("places")).withColumn(
        "votes", forest.forest_votes(forests)(F.col("matrix"), F.col("places"))).collect()}
    assert got == {1: [low, high, low], 2: [low, high], 3: None, 4: [], 5: [high, high, high], 6: [high], 7: [low]}


@pytest.mark.parametrize("most", [forest.WORKER_MAX_NODES, 0])
def test_labels_are_those_that_the_votes_choose(spark, forests, monkeypatch, most):
    monkeypatch.setattr(forest, "WORKER_MAX_NODES", most)
    rows = [(1, "one", [[1.0, 9.0], [2.0, 0.0]]), (2, "two", [[9.0, 1.0]]), (3, "one", None), (4, "two", [])]
    df = spark.createDataFrame(rows, "id int, model_name string, matrix array<array<double>>").withColumn("version", F.lit(1))
    df = df.join(forests, forest.VERSION_KEY)
    labels = forest.forest_labels(forests)(F.col("matrix"), forest.feature_order(["a", "b"]))
    assert {r.id: r.labels for r in df.withColumn("labels", labels).collect()} == {1: ["low", "high"], 2: ["low"], 3: None, 4: []}


def test_the_first_class_wins_a_tie_and_a_missing_one_has_no_name():
    nan = float("nan")
    votes = np.array([[0.1 + 0.2, 0.3], [0.3, 0.1 + 0.2], [0.2, 0.3], [nan, 0.0], [nan, nan]])
    assert forest._chosen_labels(votes, ["low", "high"]).to_pylist() == ["low", "low", "high", "high", None]
    assert forest._chosen_labels(votes, ["low"]).to_pylist() == ["low", "low", None, None, None]
    assert forest._chosen_labels(votes[:2], None).to_pylist() == [None, None]
    assert forest._chosen_labels(votes[:2, :0], ["low"]).to_pylist() == [None, None]


def test_rows_are_scored_once_whatever_is_asked_of_the_answers(spark, forests):
    one = forests.where(F.col("model_name") == "one")
    df = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0)], "a double, b double")
    scored = forest.score_forest(df, one, ["a", "b"]).where(F.col("predicted_label") == "high")
    assert scored._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [(r.a, r.votes) for r in scored.collect()] == [(2.0, [0.0, 1.25])]


def test_copies_are_dropped_with_one_sort_and_all_partitions_stay(spark):
    rows = spark.createDataFrame([(k // 2, str(k // 2)) for k in range(40)], "id int, text string")
    one = one_per_key(rows, "id")
    assert one._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    assert sorted(map(tuple, one.collect())) == [(k, str(k)) for k in range(20)]
    assert one.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
