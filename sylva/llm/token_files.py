"""Write documents as token ids in ORC files, and read them back.

ORC stores the ids with run-length encoding in stripes, each with a row index and a
Bloom filter on the document id: readers take stripes in parallel and skip those that
cannot hold the documents asked for. Files follow the order of the document ids.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sylva.llm.scratch import new_folder
from sylva.llm.texts import slices

END_ID = 0
STRIPE_BYTES = 16 << 20
#: Text of one file, about.
FILE_BYTES = 64 << 20
#: Encoded words that a worker remembers at most.
REMEMBERED = 600_000
FILES = "doc_id long, part int, part_start long, n_tokens int, ids array<int>"

_WORD = re.compile(r"[ \t\n\v\f\r]*[^ \t\n\v\f\r]+|[ \t\n\v\f\r]+")
#: Where a space belongs to the white space after it, not to a word.
_LOOSE_SPACE = re.compile(" [ \t\n\v\f\r]| $")
#: White space beyond ASCII, and separators that not all libraries count as white space.
_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Signs that end a piece of letters and are a piece of their own at the end of a word.
_CLOSING = frozenset(".,;:!?")
#: How byte-level BPE splits text.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Byte-level BPE writes printable bytes as themselves and the others as characters from 256 on.
_PRINTED = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
_BYTE_TEXT = {b: chr(b) for b in _PRINTED} | {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in _PRINTED)}


class _Encoded(dict):
    """Ids by text. A text is encoded when it is first asked for, and forgotten when many others were asked for since."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        ids = self[text] = self.older.get(text) or self.encode(text)
        return ids


class WordEncoder:
    """Byte-level BPE of whole texts by the tokenizer's own model, with each distinct word encoded once.

    The split never joins a character with the white space after it, so white space
    with the word behind it can be encoded by itself. Texts with other than ASCII white
    space or with one of the tokenizer's added tokens, and tokenizers that split or normalise
    otherwise, go through the library in one piece.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        parts = json.loads(definition)
        self.added = [t["content"] for t in parts.get("added_tokens") or ()]
        split = parts.get("pre_tokenizer") or {}
        self.by_word = not parts.get("normalizer") and split.get("type") == "ByteLevel" and not split["add_prefix_space"] and split.get("use_regex", True)
        self.words = _Encoded(self._encode_word)
        self.pieces = _Encoded(self._encode_piece)
        self.after_space = _Encoded(self._encode_after_space)

    def _encode_piece(self, piece: str) -> bytes:
        plain = piece.isascii() and piece.isprintable()
        tokens = self.model.tokenize(piece.replace(" ", "\u0120") if plain else "".join(map(_BYTE_TEXT.__getitem__, piece.encode())))
        return array("i", [t.id for t in tokens]).tobytes()

    def _encode_word(self, word: str) -> bytes:
        return b"".join([self.pieces[p] for p in _SPLIT.findall(word)])

    def _encode_after_space(self, word: str) -> bytes:
        """The ids of a space and what stands between it and the next one."""
        if word.isalpha():
            return self._encode_piece(f" {word}")
        if word[-1:] in _CLOSING and word[:-1].isalpha():  # the word without it is often known
            return self.after_space[word[:-1]] + self.pieces[word[-1]]
        return b"".join([self.words[w] for w in _WORD.findall(f" {word}")])

    def encode(self, text: str) -> np.ndarray:
        if not self.by_word or _OTHER_SPACE.search(text) or any(t in text for t in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        if _LOOSE_SPACE.search(text):
            return np.frombuffer(b"".join(map(self.words.__getitem__, _WORD.findall(text))), np.int32)
        # Every space begins a word here, and splitting at it is fastest.
        first, *rest = text.split(" ")
        return np.frombuffer(b"".join([*map(self.words.__getitem__, _WORD.findall(first)), *map(self.after_space.__getitem__, rest)]), np.int32)


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, kept between tasks."""
    if (key := hash(definition)) not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, *, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every document, append the end id and write ORC files in ascending order of document id.

    A null text is an empty one: its only token is the end id. Repeated ids stay
    together, rows without an id come first.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int32()), ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids = [np.append(encoder.encode(t or ""), np.int32(END_ID)) for t in batch.column("text").to_pylist()]
            count = np.array([len(x) for x in ids])
            ends = np.cumsum(count)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(np.full(len(ids), part), pa.int32()), pa.array(start + ends - count), pa.array(count, pa.int32()), lists], schema=kind)
            start += int(ends[-1])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(size // FILE_BYTES + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInArrow(run, FILES).write.option("compression", "zstd").option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.create.index", "true").option("orc.bloom.filter.columns", "doc_id").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with ``start``, the number of ids in all documents before.

    A filter on ``doc_id`` reaches the files and skips stripes by range and Bloom filter.
    """
    rows = spark.read.schema(FILES).orc(path)
    # One row per file part, however many documents there are.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()
    before, starts = 0, {}
    for part, n in sorted(parts):
        starts[part] = before
        before += n
    table = spark.createDataFrame(list(starts.items()), "part int, before long")
    return rows.join(F.broadcast(table), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "ids")


def with_crc32(rows: DataFrame) -> DataFrame:
    """Replace ids by the CRC-32 of them as little-endian unsigned 32-bit integers."""
    names = [c for c in rows.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values, at = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(sums, pa.int64())], [*names, "ids_crc32"])

    return rows.mapInArrow(run, ", ".join(f"{c} {t}" for c, t in rows.dtypes if c != "ids") + ", ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and give place, length and checksum of each."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = new_folder(docs, "tokens")
    write_tokens(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return with_crc32(read_tokens(spark, path))
