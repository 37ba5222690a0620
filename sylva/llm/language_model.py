"""Score texts with a model of up to three words in a row whose counts are kept in Elias-Fano tries.

Texts are encoded in blocks. Each block sends its distinct words, pairs and triples, with
their counts in the training texts, to the shards they belong to. A shard adds the
counts up, builds its part of the model, and answers every block in the order in which
it was asked, so that only one small code for each of them travels back. Nothing
that grows with the corpus is held in one place.

A shard keeps its pairs or triples in a trie of two levels. Contexts and, behind monotone pointers,
the words that follow them are increasing sequences, stored in about two bits more than
their information content and mapped from a file. An entry is found by the next value at
or after it among the followers of its context, which is one word or two.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.samples import fold
from sylva.llm.scratch import written
from sylva.llm.texts import SPACED, find_words, hash_words, slices, text_bytes

BLOCK_BYTES = 8 << 20
#: Text for which one shard of words is made, and ``1 << PART_BITS`` shards each of pairs and of triples.
SHARD_BYTES = 64 << 20
PART_BITS = 2
#: Kinds of shards: single words, pairs, triples.
KINDS = 3
#: Odd factors that mix the bits of hashes.
MIX, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Takes a product with ``SPREAD`` back to the number it was made from.
GATHER = np.uint64(pow(int(SPREAD), -1, 1 << 64))
#: The hash of the token that ends every text; it is also the context of the first word.
END = np.uint64(0x5851F42D4C957F2D)
#: How many observations of a context weigh as much as the distribution of the next shorter one.
PRIOR = 50.0
#: Counts are kept in steps of an eighth of a power of two.
STEPS = 8

_ROW = "shard long, block long, keys binary, counts binary"
_BLOCK = "block long, doc_ids array<long>, train array<boolean>, lengths binary, words binary, vocabulary binary"
_ANSWER = "shard long, block long, answer binary, types long, tokens long"


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Compress an array: differences if it ascends, byte by byte of all values.

    The lowest bytes may be as good as random and the highest all alike, so each place gets a code of its own.
    """
    if ascending:
        values = np.diff(values, prepend=values.dtype.type(0))
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    packed = [zstandard.ZstdCompressor(level=1).compress(plane.tobytes()) for plane in planes]
    return np.array([len(p) for p in packed], np.uint32).tobytes() + b"".join(packed)


def unpack(packed: bytes, kind: type, ascending: bool = False) -> np.ndarray:
    places = np.dtype(kind).itemsize
    ends = 4 * places + np.cumsum(np.frombuffer(packed, np.uint32, places), dtype=np.int64)
    planes = [zstandard.ZstdDecompressor().decompress(packed[a:b]) for a, b in zip([4 * places, *ends[:-1]], ends, strict=True)]
    values = np.ascontiguousarray(np.frombuffer(b"".join(planes), np.uint8).reshape(places, -1).T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if ascending else values


class EliasFano:
    """An increasing sequence of 64-bit numbers: low bits as they are, high bits as ones between zeros."""

    def __init__(self, values: np.ndarray, top: int):
        self.n = len(values)
        self.low_bits = np.uint64(max((top // max(self.n, 1)).bit_length() - 1, 0))
        low = values & ((np.uint64(1) << self.low_bits) - np.uint64(1))
        spot = np.arange(self.n, dtype=np.uint64) * self.low_bits
        word, shift = (spot >> np.uint64(6)).astype(np.int64), spot & np.uint64(63)
        self.low = np.zeros(self.n * int(self.low_bits) // 64 + 2, np.uint64)
        np.bitwise_or.at(self.low, word, low << shift)
        over = (shift + self.low_bits) > 64
        np.bitwise_or.at(self.low, word[over] + 1, low[over] >> (np.uint64(64) - shift[over]))
        high = (values >> self.low_bits).astype(np.int64)
        bits = np.zeros(-(-(self.n + (top >> int(self.low_bits)) + 2) // 64) * 64, np.uint8)
        bits[high + np.arange(self.n)] = 1
        self.high = np.packbits(bits, bitorder="little").view(np.uint64)
        self.zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(self.high).astype(np.int64))])

    def arrays(self) -> list[str]:
        return ["low", "high", "zeros"]

    def _bucket(self, high: np.ndarray) -> np.ndarray:
        """How many values have a smaller high part: the ones before the zero of that number."""
        word = np.searchsorted(self.zeros, high, side="left") - 1
        rest = high - self.zeros[np.maximum(word, 0)] - 1
        free = ~self.high[np.maximum(word, 0)]
        place = np.zeros(len(high), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(free & np.uint64((1 << width) - 1)).astype(np.int64)
            skip = rest >= count
            rest -= count * skip
            place += width * skip
            free = np.where(skip, free >> np.uint64(width), free)
        return np.where(high > 0, word * 64 + place + 1 - high, 0)

    def _low(self, at: np.ndarray) -> np.ndarray:
        spot = at.astype(np.uint64) * self.low_bits
        word, shift = (spot >> np.uint64(6)).astype(np.int64), spot & np.uint64(63)
        both = (self.low[word] >> shift) | np.where(shift > 0, self.low[word + 1] << (np.uint64(64) - np.maximum(shift, np.uint64(1))), np.uint64(0))
        return both & ((np.uint64(1) << self.low_bits) - np.uint64(1))

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first number at or after each value, and whether it is equal."""
        if not self.n:
            return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
        high = (values >> self.low_bits).astype(np.int64)
        low = values & ((np.uint64(1) << self.low_bits) - np.uint64(1))
        at, stop = self._bucket(high), self._bucket(high + 1)
        end = stop.copy()
        going = np.flatnonzero(at < end)
        while len(going):  # a frequent context has many followers with the same high part
            middle = (at[going] + end[going]) >> 1
            less = self._low(middle) < low[going]
            at[going[less]] = middle[less] + 1
            end[going[~less]] = middle[~less]
            going = going[at[going] < end[going]]
        equal = at < stop
        equal[equal] = self._low(at[equal]) == low[equal]
        return at, equal


class GramTrie:
    """Contexts, pointers to their followers, and a quantised count for each follower."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        context = keys >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])) if len(keys) else np.zeros(0, np.int64)
        self.contexts = EliasFano(context[first], 1 << 32)
        rank = np.repeat(np.arange(len(first), dtype=np.uint64), np.diff(np.append(first, len(keys))))
        # A follower counts from where its context begins, which keeps all of them in one increasing sequence.
        self.followers = EliasFano((rank << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF)), len(first) << 32)
        self.codes = (np.log2(np.maximum(counts, 1)) * STEPS).astype(np.uint16) + np.uint16(1)
        self._map_from_file()

    def _map_from_file(self) -> None:
        """Keep the levels in an unnamed file of the task, so that memory holds only what is being read."""
        with tempfile.TemporaryFile() as file:
            for owner, name in [*((e, n) for e in (self.contexts, self.followers) for n in e.arrays()), (self, "codes")]:
                array = getattr(owner, name)
                if len(array):
                    file.seek(0, 2)
                    start = file.tell()
                    file.write(array.tobytes())
                    file.flush()
                    setattr(owner, name, np.memmap(file, array.dtype, "r", start, array.shape))

    def codes_of(self, keys: np.ndarray) -> np.ndarray:
        """The code of each key, 0 for those that the training texts lack."""
        rank, known = self.contexts.find(keys >> np.uint64(32))
        out = np.zeros(len(keys), np.uint16)
        at, there = self.followers.find((rank[known].astype(np.uint64) << np.uint64(32)) | (keys[known] & np.uint64(0xFFFFFFFF)))
        out[np.flatnonzero(known)[there]] = self.codes[at[there]]
        return out


def counts_of(codes: np.ndarray) -> np.ndarray:
    """The counts that codes stand for, at most one step below the true ones."""
    return np.where(codes > 0, np.exp2((codes - 1.0) / STEPS), 0)


def encode_blocks(docs: DataFrame) -> DataFrame:
    """Texts (doc_id, text, train) as numbers into the sorted word hashes of their block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
            low, starts, ends, rows = find_words(*text_bytes(batch.column("text")), SPACED)
            hashes = np.insert(hash_words(low, starts, ends), rows[1:], END)
            vocabulary, words = np.unique(hashes, return_inverse=True)
            values = [
                pa.array([(TaskContext.get().partitionId() << 32) + k]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())), pa.array([batch.column("train").to_pylist()], pa.list_(pa.bool_())),
                *(pa.array([x], pa.binary()) for x in (pack((np.diff(rows) + 1).astype(np.uint32)), pack(words.astype(np.uint32)), pack(vocabulary, ascending=True)))]
            yield pa.RecordBatch.from_arrays(values, ["block", "doc_ids", "train", "lengths", "words", "vocabulary"])

    return docs.mapInArrow(run, _BLOCK)


def _before(words: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    """What stands before each token: ``end`` at the beginning of a text."""
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[np.cumsum(lengths) - lengths] = end
    return before


def _grams(words: np.ndarray, lengths: np.ndarray, vocabulary: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct pairs and the distinct triples of a block, ascending, each with the one that ends at each token.

    A key is half a hash of the context and half a hash of the word.
    """
    end = np.searchsorted(vocabulary, END)
    one = _before(words, lengths, end)
    two = _before(one, lengths, end)
    low, half = vocabulary[words] >> np.uint64(32), np.uint64(32)
    contexts = vocabulary[one] >> half, ((vocabulary[two] * MIX + vocabulary[one]) * MIX) >> half
    return [np.unique((context << half) | low, return_inverse=True) for context in contexts]


def _questions(keys: list[np.ndarray], bits: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Which words, pairs and triples of a block each shard is asked for, always in the same order: shard, kind, places.

    Shards follow from whole keys, so that a frequent context is spread over all of them. Each gets one
    stretch of the spread keys in ascending order: the closer they lie, the less room their differences take.
    """
    for kind, own in enumerate(keys):
        width = bits + PART_BITS * (kind > 0)
        spread = own * SPREAD
        order = np.argsort(spread)
        cuts = np.searchsorted(spread[order] >> np.uint64(64 - width), np.arange((1 << width) + 1, dtype=np.uint64)).tolist()
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if a < b:
                yield k * KINDS + kind, kind, order[a:b]


def _read_block(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return unpack(row["words"], np.uint32).astype(np.int64), unpack(row["lengths"], np.uint32).astype(np.int64), unpack(row["vocabulary"], np.uint64, ascending=True)


def _ask(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
                words, lengths, vocabulary = _read_block(row)
                (pairs, pair), (triples, triple) = _grams(words, lengths, vocabulary)
                keys = [vocabulary, pairs, triples]
                train = np.repeat(np.array(row["train"], bool), lengths)
                counts = [np.bincount(at[train], minlength=len(own)).astype(np.uint32) for own, at in zip(keys, (words, pair, triple), strict=True)]
                out = [(shard, row["block"], pack(keys[kind][own] * SPREAD, ascending=True), pack(counts[kind][own])) for shard, kind, own in _questions(keys, bits)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["shard", "block", "keys", "counts"])

    return run


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come ordered by shard; a shard is answered when all its rows are there."""

    def answers(shard: int, rows: list[tuple[int, bytes, bytes]]) -> Iterator[pa.RecordBatch]:
        keys = np.concatenate([unpack(k, np.uint64, ascending=True) for _, k, _ in rows]) * GATHER
        counts = np.concatenate([unpack(c, np.uint32) for *_, c in rows])
        order = np.argsort(keys[counts > 0])
        keys, counts = keys[counts > 0][order], counts[counts > 0][order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        counts = np.add.reduceat(counts.astype(np.int64), first) if len(first) else np.zeros(0, np.int64)
        keys = keys[first]
        grams = shard % KINDS > 0
        trie = GramTrie(keys, counts) if grams else None
        for k, (block, asked, _) in enumerate(rows):
            asked = unpack(asked, np.uint64, ascending=True) * GATHER
            if trie:
                answer = trie.codes_of(asked)
            else:
                at = np.minimum(np.searchsorted(keys, asked), max(len(keys) - 1, 0))
                answer = np.where(keys[at] == asked, counts[at], 0) if len(keys) else np.zeros(len(asked), np.int64)
            total = (0, 0) if grams or k else (len(keys), int(counts.sum()))
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (shard, block, pack(answer), *total)], ["shard", "block", "answer", "types", "tokens"])

    current, rows = None, []
    for batch in batches:
        for shard, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if shard != current and rows:
                yield from answers(current, rows)
                rows = []
            current = shard
            rows.append(tuple(row))
    if rows:
        yield from answers(current, rows)


def _score(bits: int, types: int, tokens: int):
    """Rows come ordered by block, the block itself before its answers."""
    kind = pa.schema([("doc_id", pa.int64()), ("train", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def scores(row: dict, answers: dict[int, bytes]) -> pa.RecordBatch:
        words, lengths, vocabulary = _read_block(row)
        (pairs, pair), (triples, triple) = _grams(words, lengths, vocabulary)
        keys = [vocabulary, pairs, triples]
        found = [np.zeros(len(own), np.uint16 if level else np.int64) for level, own in enumerate(keys)]
        for shard, level, own in _questions(keys, bits):
            found[level][own] = unpack(answers[shard], found[level].dtype.type)
        counts, of_pair, of_triple = found[0], counts_of(found[1])[pair], counts_of(found[2])[triple]
        single = (counts + 1) / (tokens + types + 1)
        begin = np.cumsum(lengths) - lengths
        end = np.searchsorted(vocabulary, END)
        after_one = (of_pair + PRIOR * single[words]) / (counts[_before(words, lengths, end)] + PRIOR)
        # The context of a triple is the pair that ends one token earlier; texts begin as often as they end.
        context = np.concatenate([[0.0], of_pair[:-1]])
        context[begin] = counts[end]
        joint = (of_triple + PRIOR * after_one) / (context + PRIOR)
        add = lambda x: np.add.reduceat(x, begin)
        columns = [row["doc_ids"], row["train"], lengths, add((counts[words] > 0).astype(np.int64)), add(np.log10(single)[words]), add(np.log10(joint))]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], schema=kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, answers = None, {}
        for batch in batches:
            for row in (r for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
                if row["shard"] < 0:
                    if block:
                        yield scores(block, answers)
                    block, answers = row, {}
                else:
                    answers[row["shard"]] = row["answer"]
        if block:
            yield scores(block, answers)

    return run


def score_texts(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", train: str = "train") -> DataFrame:
    """One row per document with its log10 probability, learned from the rows where ``train`` is true.

    Words are what stands between white space, in lower case; every text ends with one
    more token. ``base_score`` takes words one by one, ``score`` by the two words before as
    well. ``n_known`` counts the tokens that the training texts have, ``train_tokens``
    all their tokens. Null and empty texts have only the end token; a null ``train`` is
    false. Repeated rows count and are scored as they stand.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max((size // SHARD_BYTES).bit_length(), 2)
    blocks = written(encode_blocks(rows), "text-blocks")
    spread = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (1 << bits) * (1 + (KINDS - 1 << PART_BITS)))
    asked = blocks.mapInArrow(_ask(bits), _ROW).repartition(spread, "shard").sortWithinPartitions("shard", "block")
    answers = written(asked.select("shard", "block", "keys", "counts").mapInArrow(_answer, _ANSWER), "block-answers")
    types, tokens = answers.agg(F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    both = blocks.withColumn("shard", F.lit(-1).cast("long")).unionByName(answers.select("shard", "block", "answer"), allowMissingColumns=True)
    scored = both.repartition("block").sortWithinPartitions("block", "shard").mapInArrow(_score(bits, types, tokens), "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from six folds of seven."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", (fold("doc_id", 7) != 2).alias("train"))
    return score_texts(docs).select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
