"""Score the quality of documents by the labels of their nearest labelled neighbours.

A text becomes counts of its byte triples and of immediate word repetitions. A
singular value decomposition of the labelled texts gives a latent space. The labelled
vectors are sent to every task, which computes the cosine of each document with each
of them, block by block; the nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.samples import bounded_sample, fold
from sylva.llm.texts import SPACED, find_words, hash_words, slices, text_bytes

TERMS = 2048
TOPICS = 48
NEIGHBOURS = 25
#: At most about so many labelled documents of each label are neighbours.
PER_LABEL = 1500


def count_terms(column: pa.Array) -> np.ndarray:
    """A row of term counts for each text; the last term counts words that repeat the one before."""
    data, bounds = text_bytes(column)
    rows = len(column)
    out = np.zeros((rows, TERMS), np.float32)
    if len(data) >= 3:
        wide = data.astype(np.uint32)
        code = (wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(8)
        doc = np.repeat(np.arange(rows + 1), [*np.diff(bounds), 0])
        for back in (1, 2):  # triples that run into the next text count for nobody
            edge = bounds[1:] - back
            doc[edge[edge >= 0]] = rows
        counted = np.bincount(doc[:-2] * TERMS + code % np.uint32(TERMS - 1), minlength=(rows + 1) * TERMS)
        out[:] = counted[: rows * TERMS].reshape(rows, TERMS)
    low, starts, ends, words = find_words(data, bounds, SPACED)
    if len(starts) > 1:
        hashes = hash_words(low, starts, ends)
        again = np.concatenate([[False], hashes[1:] == hashes[:-1]])
        again[words[:-1][words[:-1] < len(again)]] = False
        out[:, -1] = np.diff(np.concatenate([[0], np.cumsum(again)])[words])
    return out


@dataclass
class Neighbours:
    """Labelled documents as unit vectors in the latent space."""

    weight: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def place(self, counts: np.ndarray) -> np.ndarray:
        scaled = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * self.weight
        vectors = scaled @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest neighbours; without any term in common, the share among all labels."""
        out = np.full(len(counts), self.prior)
        if not len(self.labels):
            return out
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(counts), 256):
            cosine = self.place(counts[at : at + 256]) @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0).astype(np.float64)
            total = weight.sum(axis=1)
            voted = total > 1e-6
            out[at : at + 256][voted] = ((weight * self.labels[near]).sum(axis=1)[voted] / total[voted]).clip(0, 1)
        return out


def fit_neighbours(labelled: DataFrame, *, text: str = "text", label: str = "label") -> Neighbours:
    """Place labelled documents in a latent space made from them. The rows given must be a bounded sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            counts = [row.tobytes() for row in count_terms(batch.column(text))]
            yield pa.RecordBatch.from_arrays([batch.column(label).cast(pa.int32()), pa.array(counts, pa.binary())], ["label", "counts"])

    rows = labelled.select(label, text).mapInArrow(run, "label int, counts binary").toArrow().sort_by([("label", "ascending"), ("counts", "ascending")])
    labels = np.array(rows["label"].to_pylist(), np.float64)
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float32).reshape(-1, TERMS)
    known = counts.any(axis=1)
    labels, counts = labels[known], counts[known]
    model = Neighbours(np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1, np.eye(TERMS, dtype=np.float32), counts, labels, float(labels.mean()) if len(labels) else 0.5)
    if len(labels):
        scaled = np.sqrt(counts / counts.sum(axis=1, keepdims=True)) * model.weight
        _, axes = np.linalg.eigh(scaled.T @ scaled)
        model.axes = np.ascontiguousarray(axes[:, ::-1][:, :TOPICS]).astype(np.float32)
        model.vectors = model.place(counts)
    return model


def score_quality(docs: DataFrame, model: Neighbours, *, text: str = "text", score: str = "score") -> DataFrame:
    """Add the vote of the nearest labelled documents on each whole text, replacing a column of that name.

    Null and empty texts get the share of label 1 among the labelled documents.
    """
    docs = docs.drop(score)
    columns = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.vote(count_terms(batch.column(text))))], [*columns, score])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four folds of five."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    sample = bounded_sample(labels.where(fold("doc_id", 5) != 0), "doc_id", "label", PER_LABEL)
    model = fit_neighbours(docs.join(F.broadcast(sample), "doc_id"))
    return score_quality(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
