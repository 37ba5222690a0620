"""Forests that grow batch by batch and never learn a row twice.

A leaf keeps counts of the rows it has seen, by feature, value bin and class. Counts of
two batches, or of two parts of one, simply add up, so each batch is counted where its
rows lie and only the counts are gathered. Their number depends on the budget of nodes,
the bins and the classes, never on the rows. A leaf splits when its counts show a gain;
splits are never taken back, so trees only grow.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.sources.tables import FOREST_NODES

# Chances that a row is drawn at most 0, 1, ... times for a tree: a Poisson distribution with mean 1.
_DRAWS = np.cumsum([0.36787944, 0.36787944, 0.18393972, 0.06131324, 0.01532831, 0.00306566])
# Cells of a count table that hold no leaf's counts but how the forest fared on the rows.
_ROWS, _RIGHT, _LOSS = -1, -2, -3


@dataclass(frozen=True)
class GrowthProfile:
    """A leaf splits on one of ``features_per_split`` features drawn for it, once it has seen
    ``min_rows`` rows, and only for a Gini gain of ``min_gain``. ``bootstrap`` weighs rows anew for each tree.
    """

    num_trees: int = 10
    max_nodes: int = 100
    min_rows: int = 20
    min_gain: float = 0.01
    features_per_split: int = 2
    bootstrap: bool = True
    seed: int = 42


@dataclass
class Node:
    """A leaf, until it has a ``feature``. ``counts`` holds rows per class, ``seen`` rows by feature, bin and class."""

    counts: np.ndarray
    seen: np.ndarray | None
    feature: int = -1
    cut: int = -1
    left: int = -1
    right: int = -1


@dataclass
class GrowingForest:
    """``cuts`` are the values that each feature may be split at, in ascending order."""

    features: tuple[str, ...]
    cuts: list[list[float]]
    profile: GrowthProfile = GrowthProfile()
    labels: list[str] = field(default_factory=list)
    trees: list[list[Node]] = field(default_factory=list)

    def __post_init__(self) -> None:
        if not self.trees:
            self.trees = [[self._leaf(np.zeros(len(self.labels)))] for _ in range(self.profile.num_trees)]

    @property
    def bins(self) -> int:
        return max(map(len, self.cuts)) + 1

    @property
    def mean_nodes(self) -> float:
        return sum(map(len, self.trees)) / len(self.trees)

    def _leaf(self, counts: np.ndarray) -> Node:
        return Node(counts, np.zeros((len(self.features), self.bins, len(self.labels))))

    def _know(self, labels: Sequence[str]) -> None:
        """Give new classes a place in all counts."""
        new = sorted(set(labels) - set(self.labels))
        self.labels += new
        for tree in self.trees if new else ():
            for node in tree:
                node.counts = np.pad(node.counts, (0, len(new)))
                if node.seen is not None:
                    node.seen = np.pad(node.seen, ((0, 0), (0, 0), (0, len(new))))

    def add(self, cells: Sequence[tuple[int, str, float]]) -> None:
        """Add counted rows to the leaves they reached, then split the leaves that gain by it."""
        self._know([label for _, label, _ in cells])
        place = {label: k for k, label in enumerate(self.labels)}
        for cell, label, weight in cells:
            rest, value_bin = divmod(cell, self.bins)
            rest, feature = divmod(rest, len(self.features))
            tree, node = divmod(rest, self.profile.max_nodes)
            leaf = self.trees[tree][node]
            leaf.seen[feature, value_bin, place[label]] += weight
            if feature == 0:
                leaf.counts[place[label]] += weight
        for number, tree in enumerate(self.trees):
            splits = [(*self._best_split(number, k, node), k) for k, node in enumerate(tree) if node.feature < 0]
            for gain, feature, cut, k in sorted(splits, reverse=True):
                if gain > 0 and len(tree) + 2 <= self.profile.max_nodes:
                    self._split(tree, k, feature, cut)

    def _best_split(self, tree: int, k: int, leaf: Node) -> tuple[float, int, int]:
        """The best gain of a split, weighted by the leaf's rows, its feature and its cut; a gain of 0 where none is good enough."""
        rows = leaf.seen[0].sum()
        if rows < self.profile.min_rows:
            return 0.0, -1, -1
        drawn = np.random.default_rng((self.profile.seed, tree, k)).permutation(len(self.features))[: self.profile.features_per_split]
        impurity = lambda n: n.sum(axis=-1) - (n**2).sum(axis=-1) / np.maximum(n.sum(axis=-1), 1e-12)
        best = (0.0, -1, -1)
        for feature in sorted(drawn.tolist()):
            left = leaf.seen[feature].cumsum(axis=0)[: len(self.cuts[feature])]
            right = leaf.seen[feature].sum(axis=0) - left
            gain = impurity(leaf.seen[feature].sum(axis=0)) - impurity(left) - impurity(right)
            gain[(left.sum(axis=1) == 0) | (right.sum(axis=1) == 0)] = 0
            if len(gain) and gain.max() > max(best[0], self.profile.min_gain * rows):
                best = (float(gain.max()), feature, int(gain.argmax()))
        return best

    def _split(self, tree: list[Node], k: int, feature: int, cut: int) -> None:
        """Turn a leaf into a split. Rows counted before its own counts began are shared out as those since then."""
        leaf = tree[k]
        seen = leaf.seen[feature]
        share = np.where(seen.sum(axis=0) > 0, seen[: cut + 1].sum(axis=0) / np.maximum(seen.sum(axis=0), 1e-12), 0.5)
        leaf.feature, leaf.cut, leaf.left, leaf.right, leaf.seen = feature, cut, len(tree), len(tree) + 1, None
        tree += [self._leaf(leaf.counts * share), self._leaf(leaf.counts * (1 - share))]

    def reach(self, binned: np.ndarray) -> np.ndarray:
        """The leaf that each row of bins reaches in each tree."""
        out = np.zeros((len(self.trees), len(binned)), np.int64)
        for at, tree in zip(out, self.trees, strict=True):
            feature, cut, left, right = (np.array([getattr(n, name) for n in tree]) for name in ("feature", "cut", "left", "right"))
            while (inner := feature[at] >= 0).any():
                rows = np.flatnonzero(inner)
                node = at[rows]
                at[rows] = np.where(binned[rows, feature[node]] <= cut[node], left[node], right[node])
        return out

    def chances(self, leaves: np.ndarray) -> np.ndarray:
        """The mean share of each class among the rows of the leaves reached."""
        total = np.zeros((leaves.shape[1], len(self.labels)))
        for at, tree in zip(leaves, self.trees, strict=True):
            counts = np.array([n.counts for n in tree])
            total += (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1e-12))[at]
        return total / len(self.trees)


def _count(forest: GrowingForest, rows: DataFrame, key: str, label: str, learn: bool) -> tuple[list[tuple[int, str, float]], dict]:
    """Rows by the leaf they reach, feature, bin and class, and how the forest fares on them as it is.

    One pass over the rows; tasks add up their counts before any are sent on.
    """
    names, profile = list(forest.features), forest.profile
    shared = rows.sparkSession.sparkContext.broadcast(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            values = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(len(names))]
            binned = np.stack([np.searchsorted(cuts, v) for cuts, v in zip(forest.cuts, values, strict=True)], axis=1)
            encoded = batch.column(len(names)).dictionary_encode()
            found, truth = encoded.dictionary.to_pylist(), encoded.indices.to_numpy()
            leaves = forest.reach(binned)
            chances = np.hstack([forest.chances(leaves), np.zeros((len(binned), 1))])  # the last column stands for unknown classes
            known = np.array([forest.labels.index(f) if f in forest.labels else -1 for f in found])[truth]
            right = (chances[:, :-1].argmax(axis=1) == known) if forest.labels else np.zeros(len(binned), bool)
            cells, labels = [_ROWS, _RIGHT, _LOSS], [None] * 3
            weights = [len(binned), right.sum(), -np.log(np.maximum(chances[np.arange(len(binned)), known], 1e-15)).sum()]
            if learn:
                draw = batch.column(len(names) + 1).to_numpy().view(np.uint64)
                for tree, at in enumerate(leaves):
                    weight = np.ones(len(at))
                    if profile.bootstrap:
                        mixed = (draw ^ np.uint64(tree * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
                        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
                        weight = np.searchsorted(_DRAWS, (mixed >> np.uint64(11)) / 2.0**53).astype(float)
                    for feature in range(len(names)):
                        cell = ((tree * profile.max_nodes + at) * len(names) + feature) * forest.bins + binned[:, feature]
                        seen, which = np.unique(cell * len(found) + truth, return_inverse=True)
                        total = np.bincount(which, weight)
                        cells += (seen[total > 0] // len(found)).tolist()
                        labels += [found[k] for k in seen[total > 0] % len(found)]
                        weights += total[total > 0].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(labels, pa.string()), pa.array(weights, pa.float64())], ["cell", "label", "weight"])

    columns = [*(F.col(n).cast("double") for n in names), F.col(label).cast("string"), F.xxhash64(F.lit(profile.seed), key)]
    counted = rows.select(*columns).mapInArrow(run, "cell long, label string, weight double").groupBy("cell", "label").agg(F.sum("weight").alias("weight")).collect()
    fared = {r.cell: r.weight for r in counted if r.cell < 0}
    n = int(fared.get(_ROWS, 0))
    report = {"n": n, "accuracy": fared[_RIGHT] / n if n else None, "loss": fared[_LOSS] / n if n else None}
    return sorted((r.cell, r.label, r.weight) for r in counted if r.cell >= 0), report


def learn(forest: GrowingForest, rows: DataFrame, *, key: str, label: str = "label") -> dict:
    """Grow the forest by a batch of rows, with features and labels that are not null.

    Returns how many rows there were, and the forest's accuracy and mean log loss on them
    before it learned them (null for an empty batch). The result depends on the rows alone, not on their
    order or partitions: ``key`` decides how often a tree draws a row.
    """
    cells, report = _count(forest, rows, key, label, learn=True)
    forest.add(cells)
    return report


def measure(forest: GrowingForest, rows: DataFrame, *, key: str, label: str = "label") -> dict:
    """Number of rows, accuracy and mean log loss of the forest as it is, without learning."""
    return _count(forest, rows, key, label, learn=False)[1]


def cut_points(rows: DataFrame, features: Sequence[str], bins: int = 32) -> list[list[float]]:
    """Values that cut each feature into about equally many rows, for the splits of a new forest."""
    shares = [k / bins for k in range(1, bins)]
    found = rows.agg(*[F.percentile_approx(f, shares, 10_000).alias(f) for f in features]).first()
    return [sorted(set(found[f] or ())) for f in features]


def node_table(spark: SparkSession, forest: GrowingForest, model_name: str, version: int) -> DataFrame:
    """The forest as rows of the node table, to be scored like any other version; classes are ordered as in ``forest.labels``."""
    rows = []
    for number, tree in enumerate(forest.trees):
        counts = [n.counts for n in tree]
        for k in reversed(range(len(tree))):  # children come after their parent
            if tree[k].feature >= 0:
                counts[k] = counts[tree[k].left] + counts[tree[k].right]
        gini = lambda c: c.sum() - (c**2).sum() / max(c.sum(), 1e-12)
        for k, n in enumerate(tree):
            split = (None,) * 4
            if n.feature >= 0:
                split = (n.feature, float(forest.cuts[n.feature][n.cut]), n.left, n.right)
            gain = None if n.feature < 0 else float(gini(counts[k]) - gini(counts[n.left]) - gini(counts[n.right])) / max(float(counts[k].sum()), 1e-12)
            rows.append((model_name, version, number, 1.0, k, *split, counts[k].tolist(), gain))
    return spark.createDataFrame(rows, FOREST_NODES)


def to_text(forest: GrowingForest) -> str:
    """The whole state of a forest as JSON, to go on growing it later."""
    node = lambda n: [n.counts.tolist(), None if n.seen is None else n.seen.tolist(), n.feature, n.cut, n.left, n.right]
    return json.dumps({"features": forest.features, "cuts": forest.cuts, "profile": asdict(forest.profile), "labels": forest.labels, "trees": [[node(n) for n in t] for t in forest.trees]})


def from_text(text: str) -> GrowingForest:
    state = json.loads(text)
    shape = (len(state["features"]), max(map(len, state["cuts"])) + 1, len(state["labels"]))
    node = lambda n: Node(np.array(n[0], float), None if n[1] is None else np.array(n[1], float).reshape(shape), *n[2:])
    return GrowingForest(tuple(state["features"]), state["cuts"], GrowthProfile(**state["profile"]), state["labels"], [[node(n) for n in t] for t in state["trees"]])
