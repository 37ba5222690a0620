"""Forests that grow batch by batch. All measurements are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from sylva.operators import growing_forest
from sylva.operators.forest import VERSION_KEY, pack_nodes, score_forest
from sylva.operators.growing_forest import GrowingForest, GrowthProfile
from sylva.plans import training

ONE_TREE = GrowthProfile(num_trees=1, max_nodes=5, min_rows=4, features_per_split=2, bootstrap=False)


def batch(spark, rows):
    return spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "id long, x double, y double, label string")


def shape(forest):
    return [[(n.feature, n.cut, n.left, n.right) for n in tree] for tree in forest.trees]


def test_one_tree_splits_where_its_counts_say(spark):
    forest = GrowingForest(("x", "y"), [[1.0, 2.0, 3.0], [5.0]], ONE_TREE)
    report = growing_forest.learn(forest, batch(spark, [(1.0, 5.0, "a"), (2.0, 6.0, "a"), (2.5, 5.0, "b"), (9.0, 6.0, "b")]), key="id")
    assert report["n"] == 4 and report["accuracy"] == 0  # it knew no class yet
    assert shape(forest) == [[(0, 1, 1, 2), (-1, -1, -1, -1), (-1, -1, -1, -1)]]  # x <= 2
    assert [n.counts.tolist() for n in forest.trees[0][1:]] == [[2, 0], [0, 2]]
    # A class that nobody had seen splits the right leaf; the first split stays.
    second = batch(spark, [(2.5, 5.0, "b"), (3.0, 5.0, "b"), (4.0, 5.0, "c"), (8.0, 5.0, "c"), (0.5, 5.0, "a")])
    assert growing_forest.learn(forest, second, key="id")["accuracy"] == pytest.approx(3 / 5)
    assert shape(forest)[0][:3] == [(0, 1, 1, 2), (-1, -1, -1, -1), (0, 2, 3, 4)]
    # The two earlier rows of class b are shared out as the later ones were.
    assert [n.counts.tolist() for n in forest.trees[0] if n.feature < 0] == [[3, 0, 0], [0, 4, 0], [0, 0, 2]]
    # The budget of five nodes is used up.
    growing_forest.learn(forest, batch(spark, [(0.5, 5.0, "a"), (1.5, 5.0, "c")] * 20), key="id")
    assert len(forest.trees[0]) == 5
    assert growing_forest.learn(forest, batch(spark, []), key="id") == {"n": 0, "accuracy": None, "loss": None}


def flowers(seed, n):
    draw = random.Random(seed)
    rows = []
    for _ in range(n):
        kind = draw.randrange(3)
        rows.append((draw.gauss((2, 5, 5)[kind], 0.8), draw.gauss((1, 1, 4)[kind], 0.8), ("a", "b", "c")[kind]))
    return rows


def test_order_and_partitions_change_nothing_and_trees_only_grow(spark):
    cuts = [[k / 2 for k in range(16)]] * 2
    one, other = GrowingForest(("x", "y"), cuts), GrowingForest(("x", "y"), cuts)
    nodes = []
    for seed in range(5):
        rows = batch(spark, flowers(seed, 300))
        before = shape(one)
        growing_forest.learn(one, rows, key="id")
        growing_forest.learn(other, rows.orderBy(F.rand(seed)).repartition(7), key="id")
        other = growing_forest.from_text(growing_forest.to_text(other))
        for old, new in zip(before, shape(one), strict=True):
            assert all(a == b for a, b in zip(old, new) if a[0] >= 0)
        nodes.append(one.mean_nodes)
    assert growing_forest.to_text(one) == growing_forest.to_text(other)
    assert nodes == sorted(nodes) and nodes[-1] > 5
    fresh = batch(spark, flowers(99, 500))
    fared = growing_forest.measure(one, fresh, key="id")
    assert fared["accuracy"] > 0.9 and fared["loss"] < 0.4
    # The node table scores like any other forest, and answers the same.
    table = growing_forest.node_table(spark, one, "online", 1)
    total = F.aggregate("class_counts", F.lit(0.0), lambda a, b: a + b)
    votes = F.transform("class_counts", lambda c: c / F.greatest(total, F.lit(1e-12)))
    names = spark.createDataFrame([("online", 1, ["x", "y"], one.labels)], "model_name string, version int, feature_names array<string>, class_labels array<string>")
    packed = pack_nodes(table.select(*VERSION_KEY, "tree_id", "feature", "threshold", votes.alias("votes"), *[F.col(c).cast("string").alias(c) for c in ("node_id", "left_id", "right_id")]), names)
    right = score_forest(fresh, packed, ["x", "y"]).where("predicted_label = label").count()
    assert right == pytest.approx(fared["accuracy"] * 500, abs=1)


def test_budgeted_curve_never_shrinks(spark, small_dir):
    rows = training.train_budgeted_forest_curve(spark, small_dir).orderBy("step").collect()
    assert [r.step for r in rows] == [1, *range(50, 501, 50)]
    sizes = [r.mean_nodes for r in rows]
    assert sizes == sorted(sizes) and 1 <= sizes[0] and 5 < sizes[-1] <= 100
    assert rows[-1].test_accuracy > 0.85 and all(r.test_accuracy is None for r in rows[:-1])
    assert all(0 <= r.batch_accuracy <= 1 and r.loss >= 0 for r in rows) and rows[-1].loss < rows[0].loss
