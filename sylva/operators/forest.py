"""Forests as data, and scoring with them by a join.

A forest is a node table: one row per node with its split (``feature <=
threshold`` goes left) or, at a leaf, its training class counts. To score,
the nodes of each version are packed into one row of arrays, and rows to
score meet that row by ``(model_name, version)``. The trees are walked for many
rows at a time, so plans stay the same size however many nodes, trees or
versions there are. It works the same on a table, inside a request's array of
rows, or on a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.vectors import TIE_DECIMALS, argmax_index, vector_sum
from sylva.operators.joins import small_side
from sylva.operators.registry import current_versions

NODE_KEY = ("model_name", "version", "tree_id", "node_id")
VERSION_KEY = ["model_name", "version"]
ROOT = "0"
# Forests of up to so many nodes are handed to the workers whole; larger ones are scored beside each row.
WORKER_MAX_NODES = 500_000

# A tree as parallel arrays, root first. ``levels`` has one entry per split on the longest path.
_TREE = ("tree_id int, levels array<int>, feature array<int>, threshold array<double>, left array<int>, "
         "right array<int>, votes array<array<double>>")


def distinct_nodes(forest_nodes: DataFrame) -> DataFrame:
    """One row per node: repeated rows of a node key are copies."""
    return forest_nodes.dropDuplicates(list(NODE_KEY))


def _pack_tree(pdf: pd.DataFrame, split_votes: bool) -> pd.DataFrame:
    """The nodes of one tree, level by level, as arrays that refer to each other by position.

    A leaf leads to itself, so a walk may take more steps than its path has. A
    split with a missing child, threshold or feature position acts as a leaf:
    its votes already stand for both sides.
    """
    nodes = {r.node_id: r for r in pdf.itertuples(index=False)}
    if ROOT not in nodes:
        return pd.DataFrame()
    places, level, depth = {ROOT: 0}, [ROOT], 0
    feature, threshold, left, right, votes = [], [], [], [], []
    while level:
        below = []
        for node_id in level:
            n, at = nodes[node_id], places[node_id]
            sides = [n.left_id, n.right_id]
            splits = (not pd.isna(n.feature) and not pd.isna(n.threshold) and 0 <= n.feature < n.num_features
                      and sides[0] != sides[1] and all(s in nodes and s not in places for s in sides))
            if splits:
                places.update({s: len(places) + k for k, s in enumerate(sides)})
                below += sides
            feature.append(int(n.feature) if splits else 0)
            threshold.append(float(n.threshold) if splits else float("inf"))
            left.append(places[sides[0]] if splits else at)
            right.append(places[sides[1]] if splits else at)
            votes.append([] if splits and not split_votes else list(n.votes))
        level, depth = below, depth + bool(below)
    first = pdf.iloc[0]
    return pd.DataFrame([{
        "model_name": first.model_name, "version": first.version, "tree_id": first.tree_id,
        "levels": list(range(depth)), "feature": feature, "threshold": threshold, "left": left, "right": right,
        "votes": votes}])


def pack_nodes(nodes: DataFrame, signatures: DataFrame, split_votes: bool = False) -> DataFrame:
    """One row per forest version: ``feature_names``, ``class_labels`` and its ``trees``, ready to score with.

    ``nodes`` has text ids, with ``ROOT`` at the top of each tree, and per node the ``votes``
    it gives each class; those of splits are only kept on demand. Versions without nodes or without
    a signature are left out.
    """
    sized = nodes.join(signatures.select(*VERSION_KEY, F.size("feature_names").alias("num_features")), VERSION_KEY)
    trees = sized.groupBy(*VERSION_KEY, "tree_id").applyInPandas(
        lambda pdf: _pack_tree(pdf, split_votes), f"model_name string, version int, {_TREE}")
    forests = trees.groupBy(*VERSION_KEY).agg(
        F.array_sort(F.collect_list(F.struct(*[c for c in trees.columns if c not in VERSION_KEY]))).alias("trees"))
    votes = F.flatten(F.transform("trees", lambda t: t["votes"]))
    forests = forests.withColumn("num_classes", F.array_max(F.transform(votes, lambda v: F.size(v))))
    packed = forests.join(signatures.select(*VERSION_KEY, "feature_names", "class_labels"), VERSION_KEY)
    return small_side(packed, rows=F.sum(F.aggregate("trees", F.lit(0), lambda n, t: n + F.size(t["left"]))))


def load_forests(forest_nodes: DataFrame, model_versions: DataFrame, model_name: str | None = None,
                 split_votes: bool = False) -> DataFrame:
    """Every forest version of the node table, or of one model, packed for scoring."""
    registry = current_versions(model_versions).where(F.col("kind") == "forest")
    if model_name is not None:
        registry = registry.where(F.col("model_name") == model_name)
    signatures = registry.select(*VERSION_KEY, F.coalesce("feature_names", F.array().cast("array<string>")).alias(
        "feature_names"), "class_labels")
    nodes = distinct_nodes(forest_nodes).join(signatures.select(*VERSION_KEY, "class_labels"), VERSION_KEY)
    # A version that names no classes still votes for as many as its nodes count.
    nodes = nodes.withColumn("num_classes", F.coalesce(F.when(F.col("class_labels").isNull(), F.size("class_counts")).otherwise(
        F.size("class_labels")), F.lit(0)))
    classes = F.when(F.col("num_classes") > 0, F.sequence(F.lit(0), F.col("num_classes") - 1)).otherwise(
        F.array().cast("array<int>"))
    counts = F.transform(classes, lambda c: F.coalesce(F.get("class_counts", c), F.lit(0.0)))
    nodes = nodes.withColumn("counts", counts).withColumn("total", vector_sum(F.col("counts")))
    votes = F.transform("counts", lambda c: F.when(F.col("total") == 0, 0.0).otherwise(
        c / F.col("total") * F.col("tree_weight")))
    return pack_nodes(nodes.select(*VERSION_KEY, "tree_id", "feature", "threshold", votes.alias("votes"), *[
        F.col(c).cast("string").alias(c) for c in ("node_id", "left_id", "right_id")]), signatures, split_votes)


def load_forest(forest_nodes: DataFrame, model_versions: DataFrame, model_name: str, version: int,
                split_votes: bool = False) -> DataFrame:
    """One forest version, packed for scoring; an unknown one is an error."""
    forest = load_forests(forest_nodes, model_versions.where(F.col("version") == version), model_name, split_votes)
    if forest.isEmpty():
        raise KeyError(f"no forest {model_name} version {version}")
    return forest


def _step(features: Column, tree: Column, at: Column) -> Column:
    """The node that ``features`` lead to from node ``at``; a leaf leads to itself."""
    return F.when(F.get(features, F.get(tree["feature"], at)) <= F.get(tree["threshold"], at),
                  F.get(tree["left"], at)).otherwise(F.get(tree["right"], at))


def _votes(features: Column, trees: Column, num_classes: Column) -> Column:
    """Per class, the sum over ``trees`` of the votes of the leaf that ``features`` reach."""
    def leaf(tree: Column) -> Column:
        return F.aggregate(tree["levels"], F.lit(0), lambda at, _: _step(features, tree, at))
    return F.aggregate(trees, F.array_repeat(F.lit(0.0), num_classes), lambda total, tree: F.zip_with(
        total, F.get(tree["votes"], leaf(tree)), lambda a, b: a + b))


def _walk(features: np.ndarray, trees: list[tuple], num_classes: int) -> np.ndarray:
    """Per row and class, the sum over ``trees`` of the votes of the leaf that the row's features reach."""
    total, rows = np.zeros((len(features), num_classes)), np.arange(len(features))
    for depth, feature, threshold, left, right, votes in trees:
        at = np.zeros(len(features), dtype=np.int64)
        for _ in range(depth):
            at = np.where(features[rows, feature[at]] <= threshold[at], left[at], right[at])
        total += votes[at]
    return total


def _list_array(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)


def _row_votes(matrix: pa.Array, order: list[int | None], trees: list[tuple], num_classes: int) -> np.ndarray:
    """The votes for each row of all matrices. ``order`` has the position in a row of each feature."""
    rows = matrix.flatten()
    values = rows.values.to_numpy(zero_copy_only=False)
    starts, widths = rows.offsets.to_numpy()[:-1], pc.list_value_length(rows).fill_null(0).to_numpy()
    features = np.full((len(rows), max(len(order), 1)), np.nan)  # a missing value leads right, as NaN does
    for i, place in enumerate(order):
        if place is not None:
            given = widths > place
            features[given, i] = values[starts[given] + place]
    return _walk(features, trees, num_classes)


def _vote_lists(votes: np.ndarray, class_labels: list[str] | None) -> pa.Array:
    return _list_array(np.full(len(votes), votes.shape[1]), pa.array(votes.ravel(), pa.float64(), from_pandas=True))


def _chosen_labels(votes: np.ndarray, class_labels: list[str] | None) -> pa.Array:
    """The class name with the most votes in each row, the first one on a tie; null where there is none."""
    names = class_labels or []
    # The last column stands for no class: it wins where no other has votes.
    ranked = np.column_stack([np.floor(votes * 10.0 ** TIE_DECIMALS + 0.5), np.full(len(votes), -np.inf)])
    ranked[np.isnan(ranked)] = -np.inf
    chosen = np.where(np.isneginf(ranked).all(axis=1), len(names), ranked.argmax(axis=1))
    return pa.array([*names, None], pa.string()).take(pa.array(np.minimum(chosen, len(names))))


def _tree_arrays(tree, num_classes: int) -> tuple:
    # Splits have no votes, and no walk ends there.
    votes = np.array([[*v, *[np.nan] * (num_classes - len(v))] for v in tree.votes], dtype=float).reshape(len(tree.left), num_classes)
    return len(tree.levels), np.array(tree.feature), np.array(tree.threshold), np.array(tree.left), np.array(tree.right), votes


def forest_votes(forests: DataFrame) -> Callable[..., Column]:
    """A function for the votes for every row of an ``array<array<double>>``, beside the columns of a packed forest.

    Its second argument gives, for each feature of the forest, its position in a row. A null matrix has no votes.
    """
    return _scorer(forests, _vote_lists, pa.list_(pa.float64()), "array<array<double>>") or _votes_beside


def forest_labels(forests: DataFrame) -> Callable[..., Column]:
    """Like :func:`forest_votes`, but for the class name that the votes for each row choose."""
    return _scorer(forests, _chosen_labels, pa.string(), "array<string>") or (lambda *args: vote_labels(_votes_beside(*args)))


def _scorer(forests: DataFrame, answer: Callable[[np.ndarray, list[str] | None], pa.Array], kind: pa.DataType,
            returns: str) -> Callable[..., Column] | None:
    """A function for the ``answer`` to the votes for every row of a matrix; None if the forests are too large for it."""
    nodes = F.aggregate("trees", F.lit(0), lambda n, t: n + F.size(t["left"]))
    if (forests.agg(F.sum(nodes)).first()[0] or 0) > WORKER_MAX_NODES:
        return None
    known = {f"{r.model_name}/{r.version}": ([_tree_arrays(t, r.num_classes) for t in r.trees], r.num_classes, r.class_labels)
             for r in forests.select(*VERSION_KEY, "trees", "num_classes", "class_labels").collect()}

    def answers(matrix: pa.Array, order: list[int | None], trees: list[tuple], num_classes: int, class_labels: list[str] | None) -> pa.Array:
        rows = answer(_row_votes(matrix, order, trees, num_classes), class_labels)
        return _list_array(pc.list_value_length(matrix).to_numpy(), rows).cast(pa.list_(kind))

    @F.arrow_udf(returns)
    def score(matrix: pa.Array, scorer: pa.Array) -> pa.Array:
        scorer = pc.if_else(matrix.is_valid(), scorer, None)
        parts, places = [pa.nulls(0, pa.list_(kind))], [np.array([], dtype=np.int64)]
        for name in scorer.unique().to_pylist():
            version, _, order = (name or "").rpartition("/")
            same = scorer.is_null() if name is None else pc.equal(scorer, name).fill_null(False)
            here = np.flatnonzero(same.to_numpy(zero_copy_only=False))
            order = [None if k == "-" else int(k) for k in order.split(",") if k]
            parts.append(answers(matrix.take(pa.array(here)), order, *known[version]) if version in known else pa.nulls(len(here), pa.list_(kind)))
            places.append(here)
        return pa.concat_arrays(parts).take(pa.array(np.argsort(np.concatenate(places))))

    # Spark repeats a deterministic function in each filter and column that uses its result; this one shall run once.
    once = score.asNondeterministic()
    return lambda matrix, order, version=F.col("version"): once(matrix, F.concat(
        "model_name", F.lit("/"), version.cast("string"), F.lit("/"), F.array_join(order.cast("array<string>"), ",", "-")))


def _votes_beside(matrix: Column, order: Column, version: Column | None = None) -> Column:
    # The rows are put in order first: inside the walk that would be done again at every split.
    ordered = F.transform(matrix, lambda row: F.transform(order, lambda k: F.get(row, k)))
    return F.transform(ordered, lambda row: _votes(row, F.col("trees"), F.col("num_classes")))


def vote_labels(votes: Column) -> Column:
    """The class name that each row's votes choose, row order kept, beside the ``class_labels`` of a packed forest."""
    return F.transform(votes, lambda v: F.get("class_labels", argmax_index(v, TIE_DECIMALS)))


def feature_order(names: Sequence[str]) -> Column:
    """Where each feature of a packed forest stands in ``names``; null for one that is not there."""
    given = F.array(*[F.lit(n) for n in names])
    return F.transform("feature_names", lambda n: F.nullif(F.array_position(given, n), F.lit(0)).cast("int") - 1)


def score_versions(df: DataFrame, forests: DataFrame, names: Sequence[str], labels_only: bool = False) -> DataFrame:
    """Append ``votes``, ``probability``, ``prediction`` and ``predicted_label`` under each row's own forest version.

    Rows name their forest in ``model_name`` and ``version``; those whose forest
    is unknown are left out. Feature columns ``names`` bind by name, whatever
    order the version declares. With ``labels_only``, just ``predicted_label`` is appended, which is faster.
    """
    scored = df.join(forests.withColumn("_order", feature_order(names)), VERSION_KEY)
    score = forest_labels(forests) if labels_only else forest_votes(forests)
    answer = F.get(score(F.array(F.array(*[F.col(n) for n in names])), F.col("_order")), 0)
    if labels_only:
        return scored.select(*df.columns, answer.alias("predicted_label"))
    scored = scored.select(*df.columns, "class_labels", answer.alias("votes"))
    total, prediction = vector_sum(F.col("votes")), argmax_index(F.col("votes"), TIE_DECIMALS)
    return scored.withColumns({
        "probability": F.when(total > 0, F.transform("votes", lambda v: v / total)),
        "prediction": prediction,
        "predicted_label": F.get("class_labels", prediction),
    })


def score_forest(df: DataFrame, forest: DataFrame, names: Sequence[str], labels_only: bool = False) -> DataFrame:
    """Score every row with the one version that ``forest`` holds; see :func:`score_versions`."""
    key = forest.select(*VERSION_KEY).first()
    return score_versions(df.withColumns({"model_name": F.lit(key.model_name), "version": F.lit(key.version)}),
                          forest, names, labels_only)


def explain_forest(df: DataFrame, forest: DataFrame, names: Sequence[str]) -> DataFrame:
    """Score every row with the one version of ``forest`` and append why: ``predicted_label``, ``base_votes``, ``class_votes``, ``credits``.

    At each split on a row's way, the votes for its predicted class change; the change is credited to the
    feature tested there. ``credits`` holds a (feature, contribution) pair for each of the version's features. The votes at
    the roots (``base_votes``) and all credits add up to ``class_votes``. The forest must be loaded with ``split_votes``.
    """
    rows = df.crossJoin(F.broadcast(forest.drop(*VERSION_KEY).withColumn("_order", feature_order(names))))  # one row
    given = F.array(*[F.col(n) for n in names])
    ordered = F.transform("_order", lambda k: F.get(given, k))

    def explain(row: Column) -> Column:
        """The explanation of a row from its features, its votes and the position of its class."""
        def share(tree: Column, at: Column) -> Column:
            return F.get(F.get(tree["votes"], at), row["place"])

        def walk(state: Column, tree: Column) -> Column:
            at = _step(row["x"], tree, state["at"])
            change = share(tree, at) - share(tree, state["at"])
            return F.struct(at.alias("at"), F.transform(state["credits"], lambda c, k: F.when(
                k == F.get(tree["feature"], state["at"]), c + change).otherwise(c)).alias("credits"))

        def add_tree(credits: Column, tree: Column) -> Column:
            start = F.struct(F.lit(0).alias("at"), credits.alias("credits"))
            return F.aggregate(tree["levels"], start, lambda state, _: walk(state, tree), lambda state: state["credits"])

        credits = F.aggregate("trees", F.transform("feature_names", lambda _: F.lit(0.0)), add_tree)
        return F.struct(
            F.get("class_labels", row["place"]).alias("predicted_label"),
            vector_sum(F.transform("trees", lambda t: share(t, F.lit(0)))).alias("base_votes"),
            F.get(row["votes"], row["place"]).alias("class_votes"),
            F.arrays_zip(F.col("feature_names").alias("feature"), credits.alias("contribution")).alias("credits"))

    # Each array of one row holds values that the next expression uses many times, so that they are computed once.
    row = F.transform(F.array(ordered), lambda x: F.struct(x.alias("x"), _votes(x, F.col("trees"), F.col("num_classes")).alias("votes")))
    row = F.transform(row, lambda r: F.struct(r["x"].alias("x"), r["votes"].alias("votes"), argmax_index(r["votes"], TIE_DECIMALS).alias("place")))
    return rows.select(*df.columns, F.get(F.transform(row, explain), 0).alias("_why")).select(*df.columns, "_why.*")
