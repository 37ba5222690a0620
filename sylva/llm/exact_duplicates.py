"""Find documents with equal text through an index of live digests.

Digests are dealt to index buckets by hash. Each bucket keeps its keys and a cuckoo
filter over them: a digest that the filter has not seen is new; a hit is looked up
among the stored keys, since filters err at times. Keys can be taken out again, which
a cuckoo filter supports, and a filter that overflows is rebuilt twice as large from
the stored keys. The index is a table, so later loads can go on from it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.scratch import written
from sylva.llm.texts import slices, text_bytes

#: Keys of one index bucket, about.
BUCKET_KEYS = 200_000
INDEX = "digest binary, keep_id long, group_size long"


class CuckooFilter:
    """Approximate membership of digests, with deletion: 16-bit fingerprints, four to a slot, two possible slots each."""

    def __init__(self, slots: int = 1024):
        self.slots = slots  # a power of two
        self.table: list[list[int]] = [[] for _ in range(slots)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") & (self.slots - 1)
        return mark, first, self._other(first, mark)

    def _other(self, slot: int, mark: int) -> int:
        return slot ^ (mark * 0x5BD1E995 & (self.slots - 1))

    def __contains__(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        return mark in self.table[a] or mark in self.table[b]

    def add(self, digest: bytes) -> bool:
        """False if there is no room; the filter must then be rebuilt."""
        mark, a, b = self._places(digest)
        slot = a if len(self.table[a]) <= len(self.table[b]) else b
        for turn in range(200):
            row = self.table[slot]
            if len(row) < 4:
                row.append(mark)
                return True
            row[turn & 3], mark = mark, row[turn & 3]
            slot = self._other(slot, mark)
        return False

    def discard(self, digest: bytes) -> None:
        """Take out one fingerprint of a digest that was added."""
        mark, a, b = self._places(digest)
        row = self.table[a] if mark in self.table[a] else self.table[b]
        if mark in row:
            row.remove(mark)


class LiveDigests:
    """One index bucket: the stored keys with smallest id and count, and the filter in front of them."""

    def __init__(self) -> None:
        self.filter = CuckooFilter()
        self.stored: dict[bytes, list] = {}

    def add(self, digest: bytes, doc_id: int | None, count: int) -> None:
        known = self.stored.get(digest) if digest in self.filter else None
        if known is not None:
            known[0] = doc_id if known[0] is None else known[0] if doc_id is None else min(known[0], doc_id)
            known[1] += count
            return
        self.stored[digest] = [doc_id, count]
        if not self.filter.add(digest):
            self._grow()

    def remove(self, digest: bytes) -> None:
        if digest in self.filter and self.stored.pop(digest, None) is not None:
            self.filter.discard(digest)

    def _grow(self) -> None:
        slots = self.filter.slots
        while True:
            slots *= 2
            self.filter = CuckooFilter(slots)
            if all(map(self.filter.add, self.stored)):
                return


_WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def text_digests(column: pa.Array) -> list[bytes]:
    """SHA-256 of each text with every run of ASCII white space as one space; null counts as empty."""
    data, bounds = text_bytes(column)
    white = _WHITE[data]
    again = np.zeros(len(data), bool)
    again[1:] = white[1:] & white[:-1]
    edges = bounds[:-1]
    again[edges[edges < len(data)]] = False
    stays = ~again
    short = memoryview(np.where(white, np.uint8(32), data)[stays])
    at = np.concatenate([[0], np.cumsum(stays)])[bounds].tolist()
    return [hashlib.sha256(short[a:b]).digest() for a, b in zip(at[:-1], at[1:], strict=True)]


def with_digest(docs: DataFrame, *, text: str = "text", digest: str = "digest") -> DataFrame:
    """Add the digest of each text."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text_digests(batch.column(text)), pa.binary())], [*names, digest])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(digest, T.BinaryType())]))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest of a batch, so that a text with very many copies stays few rows."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).group_by("digest").aggregate([("doc_id", "min"), ([], "count_all")])
        yield from pa.table([rows["digest"], rows["doc_id_min"], rows["count_all"]], ["digest", "keep_id", "group_size"]).to_batches()


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    live = LiveDigests()
    for batch in batches:
        for digest, doc_id, count, gone in zip(*(batch.column(c).to_pylist() for c in ("digest", "keep_id", "group_size", "gone")), strict=True):
            if gone:
                live.remove(digest)
            else:
                live.add(digest, doc_id, count)
    keep_ids, counts = (pa.array([row[k] for row in live.stored.values()], pa.int64()) for k in (0, 1))
    yield from pa.table([pa.array(live.stored, pa.binary()), keep_ids, counts], ["digest", "keep_id", "group_size"]).to_batches(10_000)


def update_index(index: DataFrame | None, added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """The index after adding rows (digest, doc_id) and then taking out rows (digest).

    An index has one row per live digest: its smallest doc_id and the number of its
    rows. Adding a digest again raises the count; removing one that is not there does
    nothing. Both tables may be empty.
    """
    parts = []
    if index is not None:
        parts.append(index.select("digest", "keep_id", "group_size", F.lit(False).alias("gone")))
    if added is not None:
        parts.append(added.select("digest", F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(_summed, INDEX).withColumn("gone", F.lit(False)))
    if removed is not None:
        parts.append(removed.select("digest", F.lit(None).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("group_size"), F.lit(True).alias("gone")))
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    rows = sum(t.count() for t in (index, added, removed) if t is not None)
    spark = changes.sparkSession
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // BUCKET_KEYS + 1)
    dealt = changes.repartition(buckets, "digest")
    if removed is not None:
        dealt = dealt.sortWithinPartitions("gone")
    return dealt.mapInArrow(_indexed, INDEX)


def _index_of(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """The digests of all documents, and the index of them."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    digests = written(with_digest(rows).select("doc_id", "digest"), "digests")
    return digests, written(update_index(None, digests), "digest-index")


def find_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the document of equal text that stays, and how many rows share the text.

    Null counts as an empty text. Of equal texts the smallest id stays; rows that also
    repeat the id all name it. Other columns are ignored.
    """
    digests, index = _index_of(docs, doc_id, text)
    return digests.join(index, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def remove_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each text, the one with the smallest id, with all its columns.

    Of rows that repeat both id and text, one stays.
    """
    name = "digest"
    while name in docs.columns:
        name += "_"
    _, index = _index_of(docs, doc_id, text)
    keep = index.select(F.col("digest").alias("kept_digest"), F.col("keep_id").alias("kept_id"))
    marked = with_digest(docs, text=text, digest=name)
    # Both columns deal out the rows, so that the copies of one text do not meet in one task.
    kept = marked.join(keep, (marked[name] == keep["kept_digest"]) & marked[doc_id].eqNullSafe(keep["kept_id"]), "left_semi")
    return kept.dropDuplicates([doc_id, name]).select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat the text of another, and which one of each text stays."""
    return find_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
