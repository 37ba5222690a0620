"""Predict the language of documents with a small convolutional network over bytes.

Text is cut into fixed-length windows. Each byte becomes a short vector; filters of
several widths slide over them, the strongest answer of each filter in a window is
kept, and a softmax turns those into probabilities. A document gets the mean over its
windows. The network is trained with numpy on a bounded sample of labelled text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.samples import bounded_sample, fold
from sylva.llm.texts import slices, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
#: Training takes about so many documents of each language, and so many windows of each.
DOCS_PER_LANGUAGE = 1000
WINDOWS_PER_DOC = 3
STEPS = 1200
UNDETERMINED = "und"

#: ASCII letters count in lower case, so that capitals need no filters of their own.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Network:
    labels: list[str]
    weights: dict[str, np.ndarray]

    def _convolve(self, windows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        embedded = self.weights["embedding"][windows]
        for width in WIDTHS:
            spans = np.lib.stride_tricks.sliding_window_view(embedded, width, axis=1)  # windows, places, embedding, width
            spans = np.ascontiguousarray(spans.swapaxes(2, 3)).reshape(-1, width * EMBEDDING)
            yield width, spans, (spans @ self.weights[f"filters{width}"]).reshape(len(windows), -1, FILTERS)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.weights["out"] + self.weights["bias"]
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities of the labels for each row of bytes."""
        parts = []
        for k in range(0, len(windows), 128):
            peaks = [answer.max(axis=1) for _, _, answer in self._convolve(windows[k : k + 128])]
            parts.append(self._softmax(np.maximum(np.concatenate(peaks, axis=1) + self.weights["threshold"], 0)))
        return np.concatenate(parts) if parts else np.zeros((0, len(self.labels)), np.float32)

    def gradients(self, windows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        layers = list(self._convolve(windows))
        peaks = [answer.argmax(axis=1) for _, _, answer in layers]
        before = np.concatenate([np.take_along_axis(a, p[:, None], axis=1)[:, 0] for (_, _, a), p in zip(layers, peaks, strict=True)], axis=1) + self.weights["threshold"]
        pooled = np.maximum(before, 0)
        error = self._softmax(pooled)
        error[np.arange(len(target)), target] -= 1
        error /= len(target)
        back = (error @ self.weights["out"].T) * (before > 0)
        out = {"out": pooled.T @ error, "bias": error.sum(axis=0), "threshold": back.sum(axis=0), "embedding": np.zeros_like(self.weights["embedding"])}
        rows = np.arange(len(windows))[:, None]
        for k, ((width, spans, answer), peak) in enumerate(zip(layers, peaks, strict=True)):
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            picked = spans.reshape(len(windows), answer.shape[1], -1)[rows, peak]  # windows, filters, width * embedding
            out[f"filters{width}"] = np.einsum("nfd,nf->df", picked, own)
            to_bytes = (own[:, :, None] * self.weights[f"filters{width}"].T).reshape(-1, EMBEDDING)
            np.add.at(out["embedding"], windows[rows[:, :, None], peak[:, :, None] + np.arange(width)].ravel(), to_bytes)
        return out


def train(windows: np.ndarray, target: np.ndarray, labels: list[str], steps: int = STEPS, batch: int = 64) -> Network:
    """Fit a network by Adam; the same input gives the same network."""
    draw = np.random.default_rng(7)
    normal = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    weights = {"embedding": draw.normal(0, 1, (256, EMBEDDING)).astype(np.float32), "threshold": np.zeros(FILTERS * len(WIDTHS), np.float32)}
    weights |= {f"filters{w}": normal(w * EMBEDDING, FILTERS) for w in WIDTHS}
    weights |= {"out": normal(FILTERS * len(WIDTHS), len(labels)), "bias": np.zeros(len(labels), np.float32)}
    model = Network(labels, weights)
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    by_label = [np.flatnonzero(target == k) for k in range(len(labels))]
    for step in range(1, steps + 1):
        # Each language is drawn equally often, however rare it is.
        pick = np.array([draw.choice(by_label[k]) for k in draw.integers(len(labels), size=batch)])
        rate = 0.01 * (1 - step / (steps + 1))
        for k, g in model.gradients(windows[pick], target[pick]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.001 * (g * g - square[k])
            weights[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def cut_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of each text, side by side, and the bounds of each text's windows.

    A short last window ends in zeros; an empty text has none.
    """
    length = np.diff(bounds)
    counts = -(-length // WINDOW)
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros((out_bounds[-1], WINDOW), np.uint8)
    shift = np.repeat(out_bounds[:-1] * WINDOW - bounds[:-1], length)
    out.reshape(-1)[np.arange(len(data)) + shift] = _LOWER[data]
    return out, out_bounds


def training_windows(docs: DataFrame, text: str, lang: str) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """A few windows of each document, with its language as a number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            windows, bounds = cut_windows(*text_bytes(batch.column(text)))
            counts = np.diff(bounds)
            taken = np.minimum(counts, WINDOWS_PER_DOC)
            doc = np.repeat(np.arange(len(counts)), taken)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(taken) - taken, taken)
            at = bounds[:-1][doc] + nth * counts[doc] // np.maximum(taken[doc], 1)
            yield pa.RecordBatch.from_arrays([batch.column(lang).take(pa.array(doc)), pa.array([w.tobytes() for w in windows[at]], pa.binary())], ["lang", "window"])

    rows = docs.select(lang, text).mapInArrow(run, "lang string, window binary").toArrow().sort_by([("lang", "ascending"), ("window", "ascending")])
    labels = sorted(set(rows["lang"].to_pylist()))
    windows = np.frombuffer(b"".join(rows["window"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    return windows, np.searchsorted(labels, rows["lang"].to_pylist()), labels


def fit_languages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> Network:
    """Train on a bounded sample of the labelled documents given."""
    sample = bounded_sample(docs.select(doc_id, text, lang), doc_id, lang, DOCS_PER_LANGUAGE)
    windows, target, labels = training_windows(sample, text, lang)
    return train(windows, target, labels) if labels else Network([], {})


def predict_languages(docs: DataFrame, model: Network, *, text: str = "text", prediction: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language of the whole text and its mean probability; columns of those names are replaced.

    Null texts and texts without a letter are ``und`` with score 0, as are all texts
    when there was nothing to learn from. Repeated rows get the same answer.
    """
    docs = docs.drop(prediction, score)
    columns = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in slices(batches, text):
            column = batch.column(text)
            known = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False) & bool(network.labels)
            best, chance = np.zeros(len(column), np.int64), np.zeros(len(column))
            if known.any():
                windows, bounds = cut_windows(*text_bytes(column))
                total = np.concatenate([np.zeros((1, len(network.labels))), np.cumsum(network.predict(windows), axis=0, dtype=np.float64)])
                mean = np.diff(total[bounds], axis=0) / np.maximum(np.diff(bounds), 1)[:, None]
                best, chance = mean.argmax(axis=1), np.clip(mean.max(axis=1), 0, 1)
            names = [network.labels[b] if k else UNDETERMINED for b, k in zip(best.tolist(), known.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(np.where(known, chance, 0.0))], [*columns, prediction, score])

    schema = T.StructType([*docs.schema.fields, T.StructField(prediction, T.StringType()), T.StructField(score, T.DoubleType())])
    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents of two folds of three."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
