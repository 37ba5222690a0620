import random

import pytest
from pyspark.sql import functions as F
from sylva.operators.forest import load_forest, load_forests, score_forest, score_versions
from sylva.sources.tables import FOREST_NODES, MODEL_VERSIONS

# A forest made up for the test: three classes, weights 1; v2 is the same trees under another feature order.
NAMES_A = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
NAMES_B = ["sepal_length", "sepal_width", "petal_width", "petal_length"]
LABELS = ["high", "low", "mid"]
TREES = {
    0: [(0, 2, 2.5, 1, 2, [10, 8, 6]), (1, None, None, None, None, [2, 3, 3]),
        (2, 3, 1.0, 3, 4, [8, 5, 3]), (3, None, None, None, None, [7, 0, 1]), (4, None, None, None, None, [1, 5, 2])],
    1: [(0, 0, 5.0, 1, 2, [4, 4, 8]), (1, None, None, None, None, [0, 0, 0]), (2, None, None, None, None, [4, 4, 8])],
    2: [(0, None, None, None, None, [2, 4, 4])],
}


def _nodes(spark, name, version, names):
    rows = []
    for tree, nodes in TREES.items():
        for node_id, feat, thr, left, right, counts in nodes:
            f = None if feat is None else names.index(NAMES_A[feat])
            rows.append((name, version, tree, 1.0, node_id, f, thr, left, right, [float(c) for c in counts],
                         None if feat is None else 0.1))
    return spark.createDataFrame(rows, FOREST_NODES)


def _registry(spark):
    rows = [("m", 1, "forest", "doubles", NAMES_A, LABELS, None, "u", None, None, None),
            ("m", 2, "forest", "doubles", NAMES_B, LABELS, None, "u", None, None, None)]
    df = spark.createDataFrame(rows, MODEL_VERSIONS)
    return df.withColumn("updated_at", F.current_timestamp()).withColumn("deployed_at", F.current_timestamp())


def _brute(x):
    votes = [0.0, 0.0, 0.0]
    for nodes in TREES.values():
        by_id = {n[0]: n for n in nodes}
        n = by_id[0]
        while n[1] is not None:
            n = by_id[n[3]] if x[NAMES_A[n[1]]] <= n[2] else by_id[n[4]]
        total = sum(n[5])
        for c in range(3):
            votes[c] += n[5][c] / total if total else 0.0
    best = max(round(v, 9) for v in votes)
    return votes, [round(v, 9) for v in votes].index(best)


def test_scores_equal_brute_force_under_both_feature_orders(spark):
    nodes = _nodes(spark, "m", 1, NAMES_A).unionByName(_nodes(spark, "m", 2, NAMES_B))
    rnd = random.Random(3)
    rows = [(i, *[round(rnd.uniform(0, 8), 1) for _ in range(4)]) for i in range(300)]
    rows += [(1000, 5.0, 1.0, 2.5, 1.0)]  # values exactly on thresholds go left
    df = spark.createDataFrame(rows, "id long, sepal_length double, sepal_width double, "
                                     "petal_length double, petal_width double")
    for version in (1, 2):
        forest = load_forest(nodes, _registry(spark), "m", version)
        got = {r.id: r for r in score_forest(df, forest, NAMES_A).collect()}
        for row in rows:
            x = dict(zip(NAMES_A, row[1:]))
            votes, pred = _brute(x)
            assert [round(v, 9) for v in got[row[0]].votes] == [round(v, 9) for v in votes]
            assert got[row[0]].prediction == pred
            assert got[row[0]].predicted_label == LABELS[pred]
            assert abs(sum(got[row[0]].probability) - 1.0) < 1e-9


def test_each_row_meets_its_own_version(spark):
    nodes = _nodes(spark, "m", 1, NAMES_A).unionByName(_nodes(spark, "m", 2, NAMES_B).where("tree_id = 0"))
    df = spark.createDataFrame([("m", 1, 6.0, 1.0, 3.0, 0.5), ("m", 2, 6.0, 1.0, 3.0, 0.5), ("m", 3, 6.0, 1.0, 3.0, 0.5)],
                               "model_name string, version int, sepal_length double, sepal_width double, "
                               "petal_length double, petal_width double")
    got = {r.version: r.votes for r in score_versions(df, load_forests(nodes, _registry(spark)), NAMES_A).collect()}
    assert got == {1: pytest.approx([7 / 8 + 0.25 + 0.2, 0.25 + 0.4, 1 / 8 + 0.5 + 0.4]), 2: pytest.approx([7 / 8, 0, 1 / 8])}


def test_split_without_a_child_answers_as_a_leaf(spark):
    nodes = _nodes(spark, "m", 1, NAMES_A).where("tree_id = 0 and node_id <> 4")
    df = spark.createDataFrame([(6.0, 1.0, 3.0, 0.5)], "sepal_length double, sepal_width double, "
                                                       "petal_length double, petal_width double")
    row = score_forest(df, load_forest(nodes, _registry(spark), "m", 1), NAMES_A).first()
    assert row.votes == pytest.approx([8 / 16, 5 / 16, 3 / 16])


def test_unknown_forest_is_an_error(spark):
    with pytest.raises(KeyError):
        load_forest(_nodes(spark, "m", 1, NAMES_A), _registry(spark), "m", 9)


def test_tie_goes_to_lowest_index(spark):
    from sylva.functions.vectors import argmax_index

    df = spark.createDataFrame([([0.2, 0.4, 0.4],), ([],), ([3.0, 1.0, 3.0],)], "v array<double>")
    assert [r.i for r in df.select(argmax_index(F.col("v")).alias("i")).collect()] == [1, None, 0]
