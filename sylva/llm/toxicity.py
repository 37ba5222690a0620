"""Score the toxicity of documents from confirmed toxic examples and unlabelled text.

Nobody has to confirm that a text is harmless: a linear classifier is trained with numpy
on toxic examples and on a sample of all texts, whose toxic part the class prior corrects
for. The risk of taking harmless text for toxic is estimated as that of all texts less
that of the toxic ones, and is kept from falling below zero, where it would only measure
how well the classifier knows the sample by heart.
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
from sylva.llm.texts import ALNUM, SLICE_BYTES, find_words, hash_words, slices, text_bytes

#: A text is the set of its words and of its runs of so many lower-case bytes, so that parts of words count too.
GRAM = 5
#: Hash buckets of words, and as many of runs.
BUCKETS = 1 << 19
PLACES = 2 * BUCKETS
#: At most so many of them are weighed, each with a share of toxic texts at least so many standard errors from that of unlabelled ones.
FEATURES = 1024
LEAST_GAP = 4.5
#: At most about so many toxic examples and unlabelled texts are learned from.
TOXIC_SAMPLE = 3000
UNLABELLED_SAMPLE = 9000

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


def term_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The row and the hash bucket of every word and of every run of ``GRAM`` bytes, a stretch of text at a time.

    In runs, characters other than letters and digits stand as one and the same.
    """
    data, bounds = text_bytes(column)
    low, starts, ends, words = find_words(data, bounds, ALNUM)
    yield np.repeat(np.arange(len(column)), np.diff(words)), (hash_words(low, starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
    for at in range(0, len(low) - GRAM + 1, SLICE_BYTES):
        stretch = low[at : at + SLICE_BYTES + GRAM - 1].astype(np.uint32)
        code = np.zeros(len(stretch) - GRAM + 1, np.uint32)
        for k in range(GRAM):
            code += stretch[k : k + len(code)] * _FACTORS[k]
        code ^= code >> np.uint32(15)
        row = np.repeat(np.arange(len(column)), np.diff(np.clip(bounds, at, at + len(stretch))))
        whole = row[: len(code)] == row[GRAM - 1 :]
        yield row[: len(code)][whole], BUCKETS + (code[whole] * np.uint32(0x2C1B3C6D) >> np.uint32(13)).astype(np.int64)


@dataclass
class ToxicityModel:
    """Weights of the chosen words and runs of bytes; ``place`` maps a bucket to its weight, or to none."""

    place: np.ndarray
    weights: np.ndarray
    bias: float

    def present(self, column: pa.Array) -> np.ndarray:
        """Which of the chosen words and runs each text holds."""
        out = np.zeros((len(column), len(self.weights)), bool)
        for row, bucket in term_buckets(column):
            place = self.place[bucket]
            known = place >= 0
            out[row[known], place[known]] = True
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.present(column) @ self.weights + self.bias, -30, 30)))


def fit_non_negative(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, *, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk with the logistic loss.

    Where the estimated risk on harmless texts is below zero, a step undoes that overfit instead.
    """
    x = np.vstack([toxic, unlabelled]).astype(np.float32)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    n = len(toxic)
    at = np.zeros(x.shape[1], np.float32)
    at[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        margin = x @ at
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        harmless = np.logaddexp(0, margin)  # the loss of calling a text harmless
        rest = harmless[n:].mean() - prior * harmless[:n].mean()
        slope = np.concatenate([-prior * chance[:n] / n, chance[n:] / len(unlabelled)])
        if rest < 0:
            slope = -slope
        else:
            slope[:n] += prior * (chance[:n] - 1) / n
        gradient = slope.astype(np.float32) @ x + decay * np.append(at[:-1], 0).astype(np.float32)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        at = at - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return at[:-1].astype(np.float32), float(at[-1])


def _telling_buckets(examples: DataFrame, text: str, toxic: str, sizes: tuple[int, int]) -> np.ndarray:
    """The buckets whose share of texts differs most between toxic and unlabelled ones, in standard errors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.unique(row * PLACES + bucket) for row, bucket in term_buckets(batch.column(text)))]))
            of_toxic = batch.column(toxic).to_numpy(zero_copy_only=False).astype(bool)[pairs // PLACES]
            counts = [np.bincount(pairs[which] % PLACES, minlength=PLACES) for which in (of_toxic, ~of_toxic)]
            held = np.flatnonzero(counts[0] + counts[1])
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[0][held]), pa.array(counts[1][held])], ["bucket", "toxic", "other"])

    counts = examples.select(text, toxic).mapInArrow(count, "bucket long, toxic long, other long").groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    share, base = F.col("toxic") / sizes[0], F.col("other") / sizes[1]
    pooled = (F.col("toxic") + F.col("other")) / sum(sizes)
    gap = F.abs(share - base) / F.sqrt(pooled * (1 + 1 / sum(sizes) - pooled) * (1 / sizes[0] + 1 / sizes[1]))
    return np.array([r.bucket for r in counts.where(gap >= LEAST_GAP).orderBy(gap.desc(), "bucket").limit(FEATURES).collect()], np.int64)


def fit_toxicity(examples: DataFrame, prior: float, *, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn from confirmed toxic texts (``toxic`` true) and unlabelled ones (false).

    ``prior`` is the share of toxic texts among the unlabelled ones. The rows given must be a
    bounded sample. Without any example of either kind every text scores ``prior``.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    sizes = {r[toxic]: r["count"] for r in examples.groupBy(toxic).count().collect()}
    model = ToxicityModel(np.full(PLACES, -1, np.int32), np.zeros(0, np.float32), float(np.log(prior / (1 - prior))))
    if not sizes.get(True) or not sizes.get(False):
        return model
    buckets = _telling_buckets(examples, text, toxic, (sizes[True], sizes[False]))
    model.place[buckets] = np.arange(len(buckets))
    model.weights = np.zeros(len(buckets), np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            packed = np.packbits(model.present(batch.column(text)), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(toxic), pa.array([p.tobytes() for p in packed], pa.binary())], [toxic, "held"])

    rows = examples.select(toxic, text).mapInArrow(run, T.StructType([T.StructField(toxic, T.BooleanType()), T.StructField("held", T.BinaryType())])).toArrow().sort_by([(toxic, "ascending"), ("held", "ascending")])
    held = np.unpackbits(np.frombuffer(b"".join(rows["held"].to_pylist()), np.uint8).reshape(len(rows), -1), axis=1)[:, : len(buckets)]
    of_toxic = np.array(rows[toxic].to_pylist())
    model.weights, model.bias = fit_non_negative(held[of_toxic], held[~of_toxic], prior)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add the chance that each whole text is toxic, replacing a column of that name.

    Null and empty texts hold nothing and get the chance of such a text.
    """
    docs = docs.drop(score)
    columns = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(batch.column(text)), pa.float64())], [*columns, score])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the toxic labels of four folds of five and from unlabelled text of the same folds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where((fold("doc_id", 5) != 0) & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    learned = lambda rows, most: bounded_sample(rows.where(fold("doc_id", 5) != 0).select("doc_id", "toxic"), "doc_id", "toxic", most)
    toxic = learned(labels.where("toxic = 1").withColumn("toxic", F.lit(True)), TOXIC_SAMPLE)
    unlabelled = learned(docs.withColumn("toxic", F.lit(False)), UNLABELLED_SAMPLE)
    examples = docs.join(F.broadcast(toxic.unionByName(unlabelled)), "doc_id")
    scored = score_toxicity(docs, fit_toxicity(examples, prior), score="score")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
