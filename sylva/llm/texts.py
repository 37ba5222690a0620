"""Text columns as numpy byte arrays: slicing batches, finding words, hashing them.

Arrow keeps the strings of a batch in one buffer, so words of many documents are
found and hashed by a few array operations and no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text handled at once inside a task; one longer document is handled alone.
SLICE_BYTES = 4 << 20

_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xBF58476D1CE4E5B9)
_MIX_C = np.uint64(0x94D049BB133111EB)


def byte_classes(separators: bytes) -> np.ndarray:
    """A table from byte to its lower-case form, with 0 for separators."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words of letters and digits; every byte of a non-ASCII character belongs to a word.
ALNUM = byte_classes(bytes(b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123)))
#: Words between ASCII white space. Byte 0 is an ordinary character here and stands as byte 1.
SPACED = byte_classes(b" \t\n\v\f\r")
SPACED[0] = 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the bounds of its rows in them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose text has at most ``most`` bytes, or of one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(bounds, bounds[start] + most, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def find_words(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, starts and ends of the words in them, and the bounds of each row's words.

    A word never runs over the end of its row.
    """
    low = classes[data]
    inside = low != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(low))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return low, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_B
    x = (x ^ (x >> np.uint64(27))) * _MIX_C
    return x ^ (x >> np.uint64(31))


def hash_words(low: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, read eight bytes at a time."""
    padded = np.concatenate([low, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(low) + 1, "<u8", padded, strides=(1,))
    length = ends - starts
    out = length.astype(np.uint64) * _MIX_A
    at, which = 0, slice(None)
    left = length
    while len(left):
        shift = (8 * (8 - np.minimum(left, 8))).astype(np.uint64)
        chunk = (eight[starts[which] + at] << shift) >> shift
        out[which] = mix(out[which] ^ chunk) + _MIX_A
        more = left > 8
        which = np.flatnonzero(more) if isinstance(which, slice) else which[more]
        left = left[more] - 8
        at += 8
    return out


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each row, and the bounds of each row's runs.

    A row with fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(bounds[:-1] - out_bounds[:-1], runs) + np.arange(out_bounds[-1])
    stop = np.repeat(bounds[1:], runs)
    out = np.full(len(at), _MIX_C)
    for k in range(size):
        there = at + k < stop
        word = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else at.astype(np.uint64)
        out = np.where(there, mix(out ^ word) * _MIX_A, out)
    return out, out_bounds
