"""Find stretches of text that repeat themselves, and cut them down to one period.

A run is a stretch of words in which words one period apart are equal. Short periods show
by comparing each word with the one so many words later. Longer ones are found at doubling
scales: at each scale, positions are selected by the hashes of the words that follow them
alone, so that a run selects the same positions in each of its periods. Two selected
positions with equal words after them propose their distance as a period, and the words
between and around them decide. Stretches of a period far below the scale would select too
many positions or none; they are known from smaller scales by then and left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.texts import find_words, hash_words, mix, slices, text_bytes

#: A run has at least so many words and so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Periods up to this one are found by comparing words directly; the scales begin beyond it.
DIRECT = 10

_NONE = np.uint64(2**64 - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Words between ASCII white space as they stand. Byte 0 is an ordinary character and stands as 255, which no text holds.
_AS_IS = np.arange(256, dtype=np.uint8)
_AS_IS[0] = 255
_AS_IS[list(b" \t\n\v\f\r")] = 0

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def _stretches(equal: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest stretches of true values that have at least ``least`` of them."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]])))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return starts[long], ends[long]


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row, from running minima of blocks of that width."""
    blocks = np.concatenate([x, np.full(-len(x) % width, _NONE)]).reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(x) - width + 1
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def _propose(short: np.ndarray, long: np.ndarray, scale: int, omitted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of selected pairs with equal contexts, for periods of ``3 * scale - 1`` to ``6 * scale - 2``.

    ``short`` and ``long`` hold hashes of the ``scale`` and ``2 * scale`` words from each position.
    """
    keys = np.where(omitted, _NONE, short)
    least = _sliding_least(keys, scale + 1)
    selected = np.flatnonzero((least != _NONE) & ((least == keys[: len(least)]) | (least == keys[scale:])))
    order = np.argsort(long[selected], kind="stable")
    places, contexts = selected[order], long[selected[order]]
    at, found = np.arange(len(places)), []
    for ahead in range(1, len(places)):
        at = at[at + ahead < len(places)]
        distance = places[at + ahead] - places[at]
        near = (contexts[at + ahead] == contexts[at]) & (distance <= 6 * scale - 2)
        at, distance = at[near], distance[near]
        if not len(at):
            break
        apart = distance >= 3 * scale - 1
        found.append((places[at[apart]], distance[apart]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place, period = (np.concatenate(parts) for parts in zip(*found, strict=True))
    # A run of three periods repeats a whole period after or before any place in it.
    last = len(short) - 1
    same = lambda a, b: (a >= 0) & (b <= last) & (short[np.clip(a, 0, last)] == short[np.clip(b, 0, last)])
    after, before = np.ones(len(place), bool), np.ones(len(place), bool)
    for k in range(1, 7):
        right, left = place + np.minimum(k * scale, period - scale), place - np.minimum(k * scale, period)
        after &= same(right, right + period)
        before &= same(left, left + period)
    return place[after | before], period[after | before]


def _equal_until(a: np.ndarray, b: np.ndarray) -> int:
    """How many first values of two arrays agree."""
    at, size = 0, 64
    while True:
        x, y = a[at : at + size], b[at : at + size]
        n = min(len(x), len(y))
        differ = x[:n] != y[:n]
        if differ.any():
            return at + int(differ.argmax())
        at += n
        if n < size:
            return at
        size = min(2 * size, 1 << 16)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs (start, end, period) in an array of word values, by start and period.

    Values that occur once part texts from each other; ``longest`` is the length of the longest text.
    """
    runs = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(DIRECT, len(words) - 1) + 1):
        starts, ends = _stretches(words[period:] == words[:-period], (LEAST_PERIODS - 1) * period)
        runs.append(np.stack([starts, ends + period, np.full(len(starts), period)], axis=1))
    short, scale = words, 1
    while LEAST_PERIODS * max(3 * scale - 1, DIRECT + 1) <= longest:
        long = mix(short[:-scale] * _ODD ^ short[scale:]) + _ODD
        if 6 * scale - 2 > DIRECT:
            known = np.concatenate(runs)
            known = known[(known[:, 2] * 3 <= scale) & (known[:, 1] - known[:, 0] >= scale)]
            depth = np.bincount(known[:, 0], minlength=len(short) + 1) - np.bincount(known[:, 1] - scale + 1, minlength=len(short) + 1)
            places, periods = _propose(short, long, scale, np.cumsum(depth)[: len(short)] > 0)
            order = np.lexsort((places, periods))
            last, covered, found = 0, 0, []
            for place, period in zip(places[order].tolist(), periods[order].tolist(), strict=True):
                if period == last and place < covered:
                    continue
                start = place - _equal_until(words[:place][::-1], words[: place + period][::-1])
                last, covered = period, place + _equal_until(words[place:], words[place + period :])
                if covered - start >= (LEAST_PERIODS - 1) * period:
                    found.append((start, covered + period, period))
            runs.append(np.array(found, np.int64).reshape(-1, 3))
        short, scale = long, 2 * scale
    runs = np.concatenate(runs)
    runs = runs[runs[:, 1] - runs[:, 0] >= LEAST_WORDS]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of a run's smallest period spans the same words.
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(column: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without those that a run repeats."""
    data, bounds = text_bytes(column)
    shown, starts, ends, words = find_words(data, bounds, _AS_IS)
    counts = np.diff(words)
    rows = np.arange(len(column))
    # One value of its own after each text keeps runs inside texts.
    spaced = np.empty(len(starts) + len(rows), np.uint64)
    parting = words[1:] + rows
    inside = np.ones(len(spaced), bool)
    inside[parting] = False
    spaced[inside] = hash_words(shown, starts, ends)
    spaced[parting] = mix(rows.astype(np.uint64) + _ODD)
    runs = find_runs(spaced, int(counts.max(initial=0)))
    row = np.searchsorted(parting, runs[:, 0])
    first = runs[:, 0] - row  # the same places without the parting values
    length = runs[:, 1] - runs[:, 0]
    fields = [pa.array(x, pa.int64()) for x in (first - words[row], length, runs[:, 2])]
    offsets = pa.array(np.searchsorted(row, np.arange(len(column) + 1)), pa.int32())
    found = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    if not len(runs) and not len(starts):
        return found, pa.array([""] * len(column), pa.string())
    repeats = np.bincount(first + runs[:, 2], minlength=len(starts) + 1) - np.bincount(first + length, minlength=len(starts) + 1)
    kept = np.flatnonzero(np.cumsum(repeats)[:-1] == 0)
    more = np.zeros(len(kept), bool)  # kept words that another one of the same text follows
    kept_bounds = np.searchsorted(kept, words)
    more[:-1] = True
    more[kept_bounds[1:][kept_bounds[1:] > 0] - 1] = False
    turns = np.zeros(len(data) + 1, np.int8)
    turns[starts[kept]] += 1
    turns[ends[kept] + more] -= 1
    shown = data.copy()
    shown[ends[kept[more]]] = 32
    sizes = np.concatenate([[0], np.cumsum(ends[kept] - starts[kept] + more)])[kept_bounds]
    text = pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(shown[np.cumsum(turns[:-1], dtype=np.int8) > 0])])
    return found, text.cast(pa.string())


def collapse_runs(docs: DataFrame, *, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add the runs of each whole text, by start and period, and its words with each run cut to its first period.

    A run (start, length, period) counts words between white space from 0. Kept words are joined by
    one space. Null, empty and blank texts have no run and collapse to an empty text. Columns of the
    names added are replaced.
    """
    docs = docs.drop(runs, collapsed)
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns, *_collapse(batch.column(text))], [*columns, runs, collapsed])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(runs, RUNS), T.StructField(collapsed, T.StringType())]))


def report_runs(docs: DataFrame) -> DataFrame:
    """For each document: how many runs it has, the one with most periods, and digests of all runs and of the collapsed text.

    Runs of equally many periods rank by start, then by period. Without a run, its columns are null.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    most = F.array_max(F.transform("runs", lambda r: F.struct((r.length / r.period).alias("periods"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period)), "")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), "most.length", (-F.col("most.period")).alias("period"),
        F.floor(F.expr("1000 * most.length div -most.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
