"""Find near-duplicate documents by a similarity join along chosen paths.

A document is the set of its word shingles. Several independent trees branch the
documents by minwise tokens, the shingles that come first in a random order: sets that
share much also share most of those. A node that holds few documents is compared
exhaustively, a larger one branches on with the next token. What looks alike there
forms loose groups, in which links are confirmed on the full shingle sets. In groups too
large to compare every pair, those that are still apart meet at their rarest common shingle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sylva.llm.components import connected_components
from sylva.llm.scratch import tasks_for, written, written_rows
from sylva.llm.texts import SPACED, find_words, hash_words, mix, shingle_hashes, slices, text_bytes

#: A pair with the least similarity 0.85 meets in a tree of depth 2 with chance 0.72, in all ten
#: trees together with more than 0.99999.
TREES = 10
DEPTH = 6
TOKENS = 64
#: Nodes and groups of up to so many documents are compared exhaustively in one task.
NODE = 1000
GROUP = 2000
#: A larger group is dealt out so many times, by another token each time.
DEALS = 8

_SEEDS = np.random.default_rng(11).integers(1, 1 << 32, (3, TOKENS), dtype=np.uint32) | np.uint32(1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ordered, and the bounds of each text's."""
    low, starts, ends, rows = find_words(*text_bytes(column), SPACED)
    hashes, bounds = shingle_hashes(hash_words(low, starts, ends), rows, size)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def minwise_tokens(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each non-empty set the first of its shingles in each of ``TOKENS`` random orders."""
    begin = bounds[:-1][np.diff(bounds) > 0]
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(begin), TOKENS), np.uint32)
    for k in range(TOKENS):
        x = (short ^ _SEEDS[0, k]) * _SEEDS[1, k]
        x ^= x >> np.uint32(16)
        x *= _SEEDS[2, k]
        out[:, k] = np.minimum.reduceat(x, begin) if len(begin) else 0
    return out


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Set size, two hashes of the whole set and the minwise tokens of each document with words."""
    kind = "doc_id long, n_shingles long, set_a long, set_b long, tokens array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, bounds = shingle_sets(batch.column("text"), size)
            count = np.diff(bounds)
            some = count > 0
            total = lambda x: (np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)])[bounds[1:]] - np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)])[bounds[:-1]]).view(np.int64)
            tokens = np.zeros((len(count), TOKENS), np.int32)
            tokens[some] = minwise_tokens(hashes, bounds).view(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(count) + 1, dtype=np.int32) * TOKENS), pa.array(tokens.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(count), pa.array(total(mix(hashes))), pa.array(total(mix(hashes ^ np.uint64(0x5555)))), lists], ["doc_id", "n_shingles", "set_a", "set_b", "tokens"])

    return docs.mapInArrow(run, kind)


def _by_group(find: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> Callable:
    """Run ``find`` on the rows of each value of ``node``; equal values must follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None

        def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
            batch = table.combine_chunks().to_batches()[0]
            node = batch.column("node").to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1], [True]]))
            found = [find(batch.slice(a, b - a)) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True) if b - a > 1]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[k] for f in found]), pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            node = table["node"].to_numpy()
            last = int(np.searchsorted(-(node[::-1] == node[-1]).astype(np.int8), 0)) if node[0] != node[-1] else len(node)
            rest = table.slice(len(node) - last)
            if last < len(node):
                yield from links(table.slice(0, len(node) - last))
        if rest is not None:
            yield from links(rest)

    return run


def _lists(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    column = batch.column(name)
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.values.to_numpy()[offsets[0] : offsets[-1]], offsets - offsets[0]


def _look_alike(least: float) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]:
    """Links that connect what shares at least that part of its minwise tokens."""

    def find(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids = batch.column("doc_id").to_numpy()
        tokens = _lists(batch, "tokens")[0].reshape(len(ids), -1)
        open_, links = np.arange(len(ids)), []
        frontier: list[int] = []
        while len(open_):
            at = frontier.pop() if frontier else None
            if at is None:
                at, open_ = int(open_[0]), open_[1:]
            near = (tokens[open_] == tokens[at]).mean(axis=1) >= least
            links += [(ids[at], ids[k]) for k in open_[near]]
            frontier += open_[near].tolist()
            open_ = open_[~near]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pairs[:, 0], pairs[:, 1]

    return find


def _confirmed(share: int) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]:
    """Links that connect sets whose intersection is at least ``share`` hundredths of their union.

    Each set is compared with all that are not yet connected with it, so the links found
    connect exactly what all links would.
    """

    def find(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids = batch.column("doc_id").to_numpy()
        values, bounds = _lists(batch, "shingles")
        _, values = np.unique(values, return_inverse=True)
        length = np.diff(bounds)
        inside = np.zeros(int(values.max(initial=0)) + 1, np.int64)
        open_ = np.arange(1, len(ids))
        flat, begin = values[bounds[1] :], bounds[1:-1] - bounds[1]
        links, frontier, at = [], [], 0
        while len(open_):
            own = values[bounds[at] : bounds[at + 1]]
            inside[own] = 1
            common = np.add.reduceat(inside[flat], begin)
            inside[own] = 0
            near = 100 * common >= share * (length[open_] + length[at] - common)
            if near.any():
                links += [(ids[at], ids[k]) for k in open_[near]]
                frontier += open_[near].tolist()
                flat = flat[np.repeat(~near, length[open_])]
                open_ = open_[~near]
            if frontier:
                at = frontier.pop()
            elif len(open_):
                at, flat, open_ = int(open_[0]), flat[length[open_[0]] :], open_[1:]
            begin = np.concatenate([[0], np.cumsum(length[open_])[:-1]]).astype(np.int64)
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pairs[:, 0], pairs[:, 1]

    return find


def _split_large(rows: DataFrame, most: int) -> DataFrame:
    """Deal the rows of nodes with more than ``most`` documents into parts, each with the node's first document too.

    Rows are (node, doc_id, n, first). Documents that are close to the first one are so
    connected through it, whatever part they are in.
    """
    parts = F.ceil(F.col("n") / most)
    dealt = rows.where(F.col("n") > most).withColumn("part", F.pmod(F.xxhash64("doc_id", "node"), parts))
    first = dealt.select("node", "n", "first").distinct().select("node", F.col("first").alias("doc_id"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    both = dealt.select("node", "doc_id", "part").unionByName(first).distinct()
    return rows.where(F.col("n") <= most).select("node", "doc_id").unionByName(both.select(F.xxhash64("node", "part").alias("node"), "doc_id"))


def _counted(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Write rows of nodes with company, with the number of documents and the first one of the node; and the size of the largest node."""
    rows, number = written_rows(rows, name)
    largest = Observation()
    counts = rows.groupBy("node").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1").coalesce(tasks_for(number))
    counts = written(counts.observe(largest, F.max("n").alias("n")), f"{name}-counts")
    return written(rows.join(counts, "node").coalesce(tasks_for(number)), f"{name}-sizes"), largest.get["n"] or 0


def _token(place: Column) -> Column:
    return F.get(F.col("tokens"), place)


def chosen_paths(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaf nodes (node, doc_id) of all trees that hold more than one document, and links (a, b) in place of very large ones.

    Documents of a large node at full depth share all tokens of its path, so they belong
    to one loose group without a comparison.
    """
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    rows = sketches.select("doc_id", "tokens", trees).select(F.xxhash64("tree", _token(F.col("tree") * DEPTH)).alias("node"), "doc_id", "tree")
    leaves, links = [], sketches.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).limit(0)
    for level in range(1, DEPTH + 1):
        counted, largest = _counted(rows, "tree-nodes")
        leaves.append(counted.where(F.col("n") <= NODE).select("node", "doc_id"))
        large = counted.where(F.col("n") > NODE)
        if level == DEPTH:
            links = large.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
        if level == DEPTH or largest <= NODE:
            break
        rows = large.join(sketches, "doc_id").select(F.xxhash64("node", _token(F.col("tree") * DEPTH + level)).alias("node"), "doc_id", "tree")
    return reduce(DataFrame.unionByName, leaves), links


def _in_nodes(rows: DataFrame) -> DataFrame:
    return rows.repartition("node").sortWithinPartitions("node", "doc_id")


def _group_rows(counted: DataFrame, largest: int, sketches: DataFrame) -> DataFrame:
    """Which documents to compare on full sets: each loose group, or parts of a large one dealt by minwise tokens."""
    rows = counted.where(F.col("n") <= GROUP).select("node", "doc_id")
    if largest <= GROUP:
        return rows
    large = counted.where(F.col("n") > GROUP)
    deal = F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))).alias("deal")
    dealt = large.join(sketches, "doc_id").select("node", "doc_id", "n", "tokens", deal)
    dealt = dealt.select(F.xxhash64("node", "deal", F.pmod(F.xxhash64(_token(F.lit(TOKENS - 1) - F.col("deal"))), F.ceil(2 * F.col("n") / GROUP))).alias("node"), "doc_id")
    whole = _split_large(large.select("node", "doc_id", "n", "first"), GROUP)  # connects all parts through the first document
    return rows.unionByName(_split_large(_counted(dealt, "large-groups")[0], GROUP)).unionByName(whole)


def _links_between(sets: DataFrame, groups: DataFrame, share: int) -> DataFrame:
    """All links between sets (node, doc_id, shingles) of the same node that ``groups`` (id, component) does not connect yet.

    The shingles of each set are ordered by how many sets of the node have them, rarest
    first. From the first shingle that two sets share, both must have enough left to reach
    the least intersection; only pairs that meet so are compared in full.
    """
    component = F.coalesce("component", "doc_id").alias("component")
    sets = written(sets.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("node", "doc_id", component, F.size("shingles").alias("n"), "shingles"), "large-group-sets")
    each = sets.select("node", "doc_id", "component", "n", F.explode("shingles").alias("shingle"))
    common = written(each.groupBy("node", "shingle").agg(F.count("*").alias("holders")).where("holders > 1"), "common-shingles")
    # Shingles of one set only come first; they meet nothing and are left out.
    ranked = each.join(common, ["node", "shingle"]).groupBy("node", "doc_id", "component", "n").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ranked"))
    placed = ranked.select("node", "doc_id", "component", "n", F.size("ranked").alias("size"), F.posexplode("ranked").alias("place", "s"))
    early = written(placed.select("node", "doc_id", "component", "n", "s.shingle", (F.col("size") - F.col("place")).alias("left")).where(f"100L * left >= {share} * n"), "early-shingles")
    # At least one of two sets lies outside the most frequent component of a shingle, and the smaller one has the shingle very early.
    by_component = early.groupBy("node", "shingle", "component").agg(F.count("*").alias("holders"), F.max(F.expr(f"{100 + share}L * left >= {2 * share} * n")).alias("very_early"))
    meeting = by_component.groupBy("node", "shingle").agg(F.max_by("component", "holders").alias("most"), F.count("*").alias("components"), F.max("very_early").alias("very_early"))
    meeting = written(meeting.where("components > 1 and very_early").select("node", "shingle", "most"), "meeting-shingles")
    one = early.join(meeting, ["node", "shingle"]).where("component <> most").select("node", "shingle", *(F.col(c).alias(f"one_{c}") for c in ("doc_id", "component", "n", "left")))
    near = one.join(early, ["node", "shingle"]).where(f"component <> one_component and {100 + share}L * least(left, one_left) >= {share} * (n + one_n)")
    pairs = written(near.select(F.greatest("doc_id", "one_doc_id").alias("a"), F.least("doc_id", "one_doc_id").alias("b")).distinct(), "meeting-pairs")
    full = sets.select("doc_id", "n", "shingles")
    both = pairs.join(full.toDF("a", "n_a", "in_a"), "a").join(full.toDF("b", "n_b", "in_b"), "b")
    return both.where((100 + share) * F.size(F.array_intersect("in_a", "in_b")) >= share * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def near_duplicate_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = 5, share: int = 80) -> DataFrame:
    """One row per document: the size of its shingle set and the smallest id it is connected with.

    Documents are linked when their sets of ``words``-word shingles share at least
    ``share`` hundredths of their union. A text with fewer words has them all as its one
    shingle; null and empty texts have none and are linked with nothing, as are rows
    without an id. Ids must tell documents apart; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = written(sketch(rows, words), "sketches")
    some = sketches.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are joined first; one document stands for all of them from here on.
    same = written(some.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("like")), "equal-sets")
    single = written(some.join(same.select(F.col("like").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "tokens").dropDuplicates(["doc_id"]), "distinct-sets")
    least = share / 100 - 4 * (share / 100 * (1 - share / 100) / TOKENS) ** 0.5  # four standard errors below
    leaves, known = chosen_paths(single)
    alike = _in_nodes(leaves.join(single, "doc_id")).mapInArrow(_by_group(_look_alike(least)), "a long, b long").unionByName(known)
    loose, largest = _counted(connected_components(alike).select(F.col("component").alias("node"), F.col("id").alias("doc_id")), "loose-groups")
    compare = written(_group_rows(loose, largest, single), "compared")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, bounds = shingle_sets(batch.column("text"), words)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("doc_id"), lists], ["node", "doc_id", "shingles"])

    full = lambda members: rows.join(members, "doc_id").select("node", "doc_id", "text").mapInArrow(sets, "node long, doc_id long, shingles array<long>")
    links = _in_nodes(full(compare)).mapInArrow(_by_group(_confirmed(share)), "a long, b long")
    if largest > GROUP:
        large = loose.where(F.col("n") > GROUP).select("node", "doc_id")
        links = written(links, "confirmed-links")
        links = links.unionByName(_links_between(full(large), written(connected_components(links), "confirmed-groups"), share))
    groups = written(connected_components(links), "near-duplicate-groups")
    named = written(same.join(groups.withColumnRenamed("id", "like"), "like", "left").select("set_a", "set_b", "n_shingles", F.coalesce("component", "like").alias("component_id")), "named-sets")
    own = sketches.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return some.join(named, ["set_a", "set_b", "n_shingles"]).select("doc_id", "n_shingles", "component_id").unionByName(own)


def remove_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = 5, share: int = 80) -> DataFrame:
    """The documents without those that are connected with a smaller id, with all columns."""
    groups = near_duplicate_groups(docs, doc_id=doc_id, text=text, words=words, share=share)
    gone = written(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("gone_id")).distinct(), "near-duplicates")
    return docs.join(gone, docs[doc_id] == gone["gone_id"], "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by a similarity of 85 hundredths on three-word shingles; the smallest id of each stays."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, share=85)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
