"""Find and remove documents that repeat passages of a benchmark.

Each slice of the corpus gets a suffix array over its words. Every suffix of every
benchmark item is searched in it by bisection, one word deeper at a time, until
nothing matches; that gives its longest verbatim matches and where they lie. The
corpus is read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.texts import ALNUM, find_words, hash_words, slices, text_bytes

#: Benchmark text that one pass over the corpus searches; a larger benchmark takes several passes.
PASS_BYTES = 32 << 20

_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", _SPANS),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("longest", T.LongType()),
    T.StructField("longest_start", T.LongType()),
    T.StructField("longest_item", T.StringType()),
])


@dataclass
class Items:
    """Benchmark items as word numbers: 0 ends an item, and each suffix knows how long a match must be."""

    names: list[str]
    vocabulary: np.ndarray
    words: np.ndarray
    suffixes: np.ndarray
    least: np.ndarray
    owner: np.ndarray


def pack_items(names: list[str], texts: list[str | None], window: int) -> Items:
    data, bounds = text_bytes(pa.array(texts, pa.string()))
    low, starts, ends, rows = find_words(data, bounds, ALNUM)
    vocabulary, number = np.unique(hash_words(low, starts, ends), return_inverse=True)
    counts = np.diff(rows)
    owner = np.repeat(np.arange(len(names)), counts)
    place = np.arange(len(number)) + owner  # one 0 after each item
    words = np.zeros(len(number) + len(names) + 1, np.int64)
    words[place] = number + 1
    left = np.repeat(rows[1:], counts) - np.arange(len(number))
    least = np.minimum(window, counts)[owner]
    whole = left >= least
    distinct = sorted(set(names))  # rows that repeat an id are one item
    named = np.searchsorted(distinct, names) if names else owner
    return Items(distinct, vocabulary, words, place[whole], least[whole], named[owner[whole]])


def suffix_array(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the words from there on, compared up to ``depth`` words or the first 0.

    Several word numbers are packed in one key; only suffixes that still tie are
    compared further.
    """
    bits = max(int(words.max(initial=1)).bit_length(), 1)
    per_key = max(62 // bits, 1)
    padded = np.concatenate([words, np.zeros(per_key, np.int64)])

    def key(at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), np.int64)
        for k in range(per_key):
            out = (out << bits) | padded[np.minimum(at + k, len(words))]
        return out

    order = starts[np.argsort(key(starts), kind="stable")]
    same = np.concatenate([[False], np.diff(key(order)) == 0]) if len(order) else np.zeros(0, bool)
    done = per_key
    while done < depth and same.any():
        group = np.cumsum(~same)
        tied = same.copy()
        tied[:-1] |= same[1:]
        at = np.flatnonzero(tied)
        part, k = order[at], key(order[at] + done)
        rank = np.lexsort((k, group[at]))
        order[at] = part[rank]
        k = k[rank]
        same[at[1:]] &= np.diff(k) == 0
        done += per_key
    return order


def longest_matches(items: Items, words: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item suffix, corpus position and length of each longest match that is long enough."""
    column = np.concatenate([words, [0]])

    def bisect(low: np.ndarray, high: np.ndarray, word: np.ndarray, depth: int, after: bool) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            there = column[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(words))]
            right = open_ & ((there <= word) if after else (there < word))
            low = np.where(right, middle + 1, low)
            high = np.where(open_ & ~right, middle, high)
        return low

    suffix = np.arange(len(items.suffixes))
    low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(order), np.int64)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray, int]] = []
    depth = 0
    while len(suffix) and len(order):
        word = items.words[items.suffixes[suffix] + depth]
        new_low = bisect(low, high, word, depth, after=False)
        new_high = np.where(word > 0, bisect(new_low, high, word, depth, after=True), new_low)
        if (long := depth >= items.least[suffix]).any():  # what drops out here has matched ``depth`` words
            found.append((suffix[long], low[long], new_low[long], depth))
            found.append((suffix[long], new_high[long], high[long], depth))
        going = new_low < new_high
        suffix, low, high = suffix[going], new_low[going], new_high[going]
        depth += 1
    parts = []
    for who, start, stop, length in found:
        n = stop - start
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start, n)
        parts.append((np.repeat(who, n), order[at], np.full(len(at), length)))
    if not parts:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def search(items: Items, column: pa.Array) -> list[dict]:
    """What each text of a column shares with the items."""
    data, bounds = text_bytes(column)
    low, starts, ends, rows = find_words(data, bounds, ALNUM)
    counts = np.diff(rows)
    hashes = hash_words(low, starts, ends)
    at = np.searchsorted(items.vocabulary, hashes)
    known = np.zeros(len(hashes), bool)
    if len(items.vocabulary):
        known = items.vocabulary[np.minimum(at, len(items.vocabulary) - 1)] == hashes
    place = np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts)
    words = np.zeros(len(hashes) + len(counts) + 1, np.int64)
    words[place] = np.where(known, at + 1, 0)
    # A match needs so many known words in a row; no other suffix can be part of one.
    stop = np.flatnonzero(words == 0)
    position = np.flatnonzero(words)
    run = stop[np.searchsorted(stop, position)] - position
    least = int(items.least.min(initial=1 << 40))
    item_length = int(np.diff(np.flatnonzero(np.concatenate([[0], items.words]) == 0)).max(initial=1))
    order = suffix_array(words, position[run >= least], item_length)
    suffix, where, length = longest_matches(items, words, order)
    out = [{"n_words": int(n), "spans": [], "items": [], "longest": 0, "longest_start": None, "longest_item": None} for n in counts]
    if not len(suffix):
        return out
    first = rows[:-1] + np.arange(len(counts))
    doc = np.searchsorted(first, where, side="right") - 1
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, where, 1)
    np.add.at(change, where + length, -1)
    hit = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    begin, end = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
    for d, s, e in zip((np.searchsorted(first, begin, side="right") - 1).tolist(), begin.tolist(), end.tolist(), strict=True):
        out[d]["spans"].append({"start": s - int(first[d]), "stop": e - int(first[d])})
    for d, i in np.unique(np.stack([doc, items.owner[suffix]]), axis=1).T.tolist():
        out[d]["items"].append(items.names[i])
    best = np.lexsort((items.owner[suffix], where, -length, doc))
    best = best[np.concatenate([[True], np.diff(doc[best]) > 0])]
    for k in best.tolist():
        d = int(doc[k])
        out[d] |= {"longest": int(length[k]), "longest_start": int(where[k] - first[d]), "longest_item": items.names[items.owner[suffix[k]]]}
    return out


def _passes(items: DataFrame, item_id: str, text: str, window: int) -> Iterator[tuple[Items, bool]]:
    """The benchmark in parts of about ``PASS_BYTES``, each small enough to send to every executor, and whether more follow."""
    items = items.select(F.col(item_id).cast("string").alias("name"), F.col(text).alias("text")).where("name is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PASS_BYTES + 1
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == k).toArrow()
        yield pack_items(rows["name"].to_pylist(), rows["text"].to_pylist(), window), k + 1 < parts


def _searched(docs: DataFrame, items: Items, text: str, keep: list[str], name: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    kind = pa.struct([
        ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
        ("items", pa.list_(pa.string())), ("longest", pa.int64()), ("longest_start", pa.int64()), ("longest_item", pa.string()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = pa.array(search(shared.value, batch.column(text)), kind)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), found], [*keep, name])

    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(name, FOUND)])
    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)


def find_leaks(docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """One row per document: its words, the word spans it shares with items, those items, and the longest match.

    A shared span consists of ``window`` or more consecutive words of an item, or of
    all words of a shorter item. Null and empty texts have no words. Repeated
    documents and repeated items are each searched as they stand; items without an id
    or text are left out. Other columns of either table are ignored.
    """
    rows, found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), []
    for part, more in _passes(items, item_id, item_text, window):
        rows = _searched(rows, part, "text", ["doc_id", *["text"] * more, *found], f"found_{len(found)}")
        found.append(f"found_{len(found)}")
    if len(found) == 1:
        return rows.select("doc_id", "found_0.*")
    each = F.array(*found)
    best = F.array_max(F.transform(each, lambda f: F.struct(f["longest"].alias("longest"), (-f["longest_start"]).alias("before"), f["longest_item"].alias("item"))))
    return rows.select(
        "doc_id", "found_0.n_words", F.flatten(F.transform(each, lambda f: f["spans"])).alias("spans"),
        F.array_distinct(F.flatten(F.transform(each, lambda f: f["items"]))).alias("items"),
        best["longest"].alias("longest"), (-best["before"]).alias("longest_start"), best["item"].alias("longest_item"))


def hit_words(spans: str = "spans") -> F.Column:
    """How many words the spans cover; spans may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(F.array_sort(spans), start, lambda a, s: F.struct(
        (a.n + F.greatest(F.lit(0), s.stop - F.greatest(a.upto, s.start))).alias("n"), F.greatest(a.upto, s.stop).alias("upto")), lambda a: a.n)


def remove_leaks(docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """The documents that share no span with any item, unchanged and in place."""
    name = "found"
    while name in docs.columns:
        name += "_"
    columns = docs.columns
    for part, _ in _passes(items, item_id, item_text, window):
        docs = _searched(docs, part, text, columns, name).where(F.size(F.col(name).spans) == 0).select(*columns)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain ten consecutive words of a benchmark item, how many words, and of which items."""
    found = find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
        "longest", "longest_start", "longest_item")
