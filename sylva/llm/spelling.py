"""Group spelling variants: words that differ by one inserted, missing or replaced letter.

The beginnings of all words are the nodes of one trie, their endings those of another, and
every node has a number. A word with a letter skipped is then a pair of numbers, one for
what stands before the letter and one for what stands after it; so is a word parted between
two letters. Two words are one edit apart exactly where such pairs are equal, so neighbours
meet in an equality join, however long the words are.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.llm.scratch import written
from sylva.llm.texts import SLICE_BYTES, mix

#: Latin letters, and the two signs that lie among them.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A variant's usual form is at least so many times as frequent.
TIMES = 5
#: Different words that a task counts before it passes them on.
HELD = 1_000_000

_LOWER = {65 + k: 97 + k for k in range(26)}
_ODD = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, *, text: str = "text", letters: int = LEAST_LETTERS) -> DataFrame:
    """How often each run of at least ``letters`` letters occurs in all whole texts, A to Z in lower case, as (word, n).

    Null and empty texts hold no word.
    """

    def table(counts: Counter) -> pa.RecordBatch:
        low = Counter()
        for word, n in counts.items():
            if len(word) >= letters:
                low[word.translate(_LOWER)] += n
        return pa.RecordBatch.from_arrays([pa.array(low.keys(), pa.string()), pa.array(low.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for value in batch.column(0):
                whole = value.as_py() or ""
                counts.update(LETTERS.findall(whole) if len(whole) <= SLICE_BYTES else (m[0] for m in LETTERS.finditer(whole)))
                if len(counts) > HELD:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _number_nodes(letters: np.ndarray, bounds: np.ndarray, seed: int) -> np.ndarray:
    """The number of the trie node after each letter of each word, the root's first: a mix of the parent's number and the letter."""
    start, size = bounds[:-1], np.diff(bounds)
    out = np.empty(len(letters) + len(size), np.uint64)
    at = start + np.arange(len(size))
    out[at] = mix(np.array([seed], np.uint64) * _ODD)
    for depth in range(int(size.max(initial=0))):
        more = size > depth
        if not more.all():
            start, size, at = start[more], size[more], at[more]
        out[at + depth + 1] = mix(out[at + depth] + (letters[start + depth] + np.uint64(1)) * _ODD)
    return out


def _tries(words: pa.Array, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The letters of words, their bounds, and the nodes before and after each place in a word."""
    texts = words.to_pylist()
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    before = _number_nodes(letters, bounds, 2 * seed)
    after = _number_nodes(letters[::-1], bounds[-1] - bounds[::-1], 2 * seed + 1)[::-1]
    return letters, bounds, before, after


def _numbering(words: DataFrame) -> int:
    """A seed with which no two nodes of the tries share a number."""
    for seed in range(1, 100):

        def run(batches: Iterator[pa.RecordBatch], seed: int = seed) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                letters, bounds, before, after = _tries(batch.column(0), seed)
                place = np.arange(len(letters)) + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                node = np.concatenate([before[place + 1], after[place]])
                _, first = np.unique(node, return_index=True)
                parent = np.concatenate([before[place], after[place + 1]])
                columns = [x[first].view(np.int64) for x in (node, parent, np.concatenate([letters, letters]))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["node", "parent", "letter"])

        steps = words.select("word").mapInArrow(run, "node long, parent long, letter long")
        shared = steps.groupBy("node").agg(F.min("parent").alias("p"), F.max("parent").alias("q"), F.min("letter").alias("l"), F.max("letter").alias("m")).where("p <> q or l <> m")
        if shared.isEmpty():
            return seed
    raise ValueError("too many words to number their beginnings and endings with 64 bits")


def _pairs(words: DataFrame, seed: int) -> DataFrame:
    """For each word (id, n) the node pairs around each skipped letter and around each place between letters.

    ``skipped`` is 0 where no letter is, 2 at the first of equal letters in a row, and 1 at the others:
    skipping any of them gives the same word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, bounds, before, after = _tries(batch.column("word"), seed)
            size = np.diff(bounds)
            row = np.repeat(np.arange(len(size)), size)
            place = np.arange(len(letters)) + row
            first = np.ones(len(letters), bool)
            first[1:] = letters[1:] != letters[:-1]
            first[bounds[:-1][size > 0]] = True
            rows = np.concatenate([row, np.repeat(np.arange(len(size)), size + 1)])
            columns = [np.concatenate([before[place], before]).view(np.int64), np.concatenate([after[place + 1], after]).view(np.int64),
                       np.concatenate([1 + first, np.zeros(len(before), np.int64)]).astype(np.int8)]
            yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in columns), batch.column("id").take(pa.array(rows)), batch.column("n").take(pa.array(rows))], ["before", "after", "skipped", "id", "n"])

    return words.select("id", "word", "n").mapInArrow(run, "before long, after long, skipped byte, id long, n long")


def near_words(words: DataFrame) -> DataFrame:
    """For each word (id, word, n) that has near ones: how many, and the most frequent (ties: smallest id), as (id, n_near, best).

    Words that share a pair differ in one letter, so such a group is never larger than the alphabet.
    """
    members = F.collect_list(F.struct("n", (-F.col("id")).alias("rank"), "skipped"))
    groups = _pairs(words, _numbering(words)).groupBy("before", "after").agg(members.alias("all")).where(F.size("all") > 1)
    groups = groups.select(
        F.reverse(F.array_sort(F.filter("all", lambda w: w.skipped > 0))).alias("other"),
        F.array_max(F.filter("all", lambda w: w.skipped == 2)).alias("longer"),
        F.size(F.filter("all", lambda w: w.skipped == 2)).alias("n_longer"),
        F.get(F.filter("all", lambda w: w.skipped == 0), F.lit(0)).alias("shorter"))
    others = F.size("other") - 1
    replaced = F.transform("other", lambda w: F.struct(
        w["rank"].alias("rank"), (others + F.when((w.skipped == 2) & F.col("shorter").isNotNull(), 1).otherwise(0)).alias("n_near"),
        F.greatest(F.when(w["rank"] == F.get("other", F.lit(0))["rank"], F.get("other", F.lit(1))).otherwise(F.get("other", F.lit(0))), F.when(w.skipped == 2, F.col("shorter"))).alias("best")))
    lengthened = F.when(F.col("shorter").isNotNull(), F.array(F.struct(F.col("shorter.rank").alias("rank"), F.col("n_longer").alias("n_near"), F.col("longer").alias("best")))).otherwise(F.array())
    found = groups.select(F.inline(F.concat(replaced, lengthened))).where("n_near > 0")
    return found.groupBy((-F.col("rank")).alias("id")).agg(F.sum("n_near").alias("n_near"), F.max(F.struct("best.n", "best.rank")).alias("best")).select(
        "id", "n_near", F.struct((-F.col("best.rank")).alias("id"), "best.n").alias("best"))


def spelling_variants(counts: DataFrame, *, least: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """The usual form of each word (word, n) that occurs at least ``least`` times, and where following forms ends.

    A word's form is the most frequent word one edit away (ties: the smallest), if at least ``times``
    as frequent; else null. ``root`` is the word itself where it has no form.
    """
    # Numbers in the order of the words, so that ties between words are ties between numbers.
    words = written(counts.where(F.col("n") >= least).orderBy("word").withColumn("id", F.monotonically_increasing_id()), "words")
    near = written(words.join(near_words(words), "id", "left").select("id", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("best.n") >= times * F.col("n"), F.col("best")).alias("form")), "near-words")
    most = words.agg(F.max("n")).first()[0] or 1
    roots = near.where("form is not null").select("id", F.col("form.id").alias("root"))
    # Every form is at least ``times`` as frequent as its variant, which bounds the chain; each join doubles what is followed.
    for _ in range(math.ceil(math.log2(max(1, math.log(max(1, most / least), times)))) if times > 1 else 0):
        roots = written(roots.join(roots.select(F.col("id").alias("root"), F.col("root").alias("next")), "root", "left").select("id", F.coalesce("next", "root").alias("root")), "roots")
    name = lambda column: words.select(F.col("id").alias(column), F.col("word").alias(f"{column}_word"))
    named = words.select("id", "word").join(near, "id").join(roots, "id", "left").withColumn("form_id", F.col("form.id"))
    named = named.join(name("form_id"), "form_id", "left").join(name("root"), "root", "left")
    return named.select("word", F.col("form_id_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", F.col("n_near").cast("long").alias("n_near"), F.col("form.n").alias("form_n"))
