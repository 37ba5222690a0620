"""SentencePiece encoding that keeps track of where in the text each piece comes from, and decoding.

A model normalises text before it splits it: a compiled character map replaces the
longest prefix it knows at each place. ``Normaliser`` does the same and records, for
each byte of the result, the byte of the text that it comes from, so that every piece
is projected to a span of the original text.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from sylva.llm.texts import slices

SPACE = "▁"
#: Encoded words that a worker remembers; it starts afresh beyond that.
REMEMBERED = 400_000


class CharacterMap:
    """A compiled character map: a double-array trie of keys, then the replacements, each ended by 0.

    A unit of the trie holds a label in its low byte, whether a value follows in bit 8,
    and the distance to its children above that.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.results = compiled[4 + size :]

    def _below(self, at: int) -> int:
        unit = self.units[at]
        return at ^ ((unit >> 10) << ((unit & 512) >> 6))

    def longest(self, data: bytes, at: int) -> tuple[int, bytes]:
        """Length and replacement of the longest key that begins there; length 0 if none does."""
        found = 0, b""
        if not self.units:
            return found
        base = self._below(0)
        for end in range(at, len(data)):
            child = base ^ data[end]
            if child >= len(self.units) or self.units[child] & 0x800000FF != data[end]:
                break
            base = self._below(child)
            if self.units[child] >> 8 & 1:
                start = self.units[base] & 0x7FFFFFFF
                found = end + 1 - at, self.results[start : self.results.index(0, start)]
        return found


class Normaliser:
    """A model's normalisation, with the source of every byte."""

    def __init__(self, spec: sentencepiece_model_pb2.NormalizerSpec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.squeeze, self.escape = spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces

    def _parts(self, data: bytes) -> Iterator[tuple[int, bytes]]:
        """The text cut into keys of the map and single characters: length, and what it becomes."""
        at = 0
        while at < len(data):
            length, becomes = self.map.longest(data, at)
            if not length:
                first = data[at]
                length = 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                becomes = data[at : at + length]
            yield length, becomes
            at += length

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes, and the end, the place in the UTF-8 text."""
        space = SPACE.encode() if self.escape else b" "
        out, source, at = bytearray(), [], 0
        blank = self.squeeze  # leading white space goes
        for length, becomes in self._parts(text.encode()):
            if self.squeeze:
                if blank:
                    becomes = becomes.lstrip(b" ")
                blank = blank if not becomes else becomes.endswith(b" ")
            if becomes:
                if self.prefix and not out:
                    out += space
                    source += [at] * len(space)
                becomes = becomes.replace(b" ", space)
                out += becomes
                source += [at] * len(becomes)
            at += length
        while self.squeeze and out.endswith(space):
            del out[-len(space) :]
            at = source[len(out)]
        return bytes(out), np.array([*source[: len(out)], at], np.int64)


class PieceEncoder:
    """Encodes whole texts as the library does, with the span of each piece in the UTF-8 text.

    Where the model maps no characters and no piece joins a character with white space
    after it, white space and the word behind it are encoded once for each distinct word.
    """

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.normalise = Normaliser(proto.normalizer_spec)
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.lengths = np.array([1 if p.type == kind.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int64)
        # In the text, an escaped space is one byte.
        self.plain_lengths = np.array([1 if p.type == kind.BYTE else len(p.piece.replace(SPACE, " ").encode()) for p in proto.pieces], np.int64)
        spec = proto.normalizer_spec
        self.by_word = (
            not spec.precompiled_charsmap and spec.add_dummy_prefix and not spec.remove_extra_whitespaces and spec.escape_whitespaces
            and proto.trainer_spec.byte_fallback and proto.trainer_spec.model_type == proto.trainer_spec.BPE
            and not any(p.type == kind.USER_DEFINED or SPACE in p.piece.lstrip(SPACE) for p in proto.pieces))
        self.known = {" ": array("i", [self.library.piece_to_id(SPACE)]).tobytes()}

    def ids(self, text: str) -> np.ndarray:
        if not self.by_word or not text or SPACE in text or "\0" in text:
            return np.array(self.library.encode(text), np.int32)
        words = re.findall(" +[^ ]*", " " + text)
        known = self.known
        new = list({w for w in words if w not in known})
        if new:
            if len(known) > REMEMBERED:
                self.known = known = {" ": known[" "]}
                new = list(set(words) - {" "})
            # The library puts the first space before each word.
            known.update(zip(new, (array("i", ids).tobytes() for ids in self.library.encode([w[1:] for w in new], num_threads=1)), strict=True))
        return np.frombuffer(b"".join([known[w] for w in words]), np.int32)

    def spans(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Where the pieces end in the UTF-8 text; each begins where the one before ends."""
        if self.by_word and SPACE not in text:
            return np.cumsum(self.plain_lengths[ids]) - 1  # less the space put in front
        normal, source = self.normalise(text)
        lengths = self.lengths[ids]
        if (unknown := ids == self.library.unk_id()).any():
            # An unknown piece is as long as its own text.
            pieces = self.library.encode(text, out_type=str)
            lengths = np.where(unknown, [len(p.encode()) for p in pieces], lengths)
        return source[np.minimum(np.cumsum(lengths), len(normal))]


_encoders: dict[str, PieceEncoder] = {}


def encoder_of(model: bytes) -> PieceEncoder:
    """One encoder per model and worker process, kept between tasks."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]



def _decode(library: SentencePieceProcessor, ids: list[int] | None) -> str:
    return library.decode(ids) if ids else ""


def encode_pieces(docs: DataFrame, model: bytes, *, text: str = "text", decoded: str | None = None) -> DataFrame:
    """Add ``ids`` and ``ends``, the end of each piece in the UTF-8 text; columns of those names are replaced.

    With ``decoded``, a column of that name gets the text that the ids decode to. A null
    text is encoded as an empty one: no pieces.
    """
    added = [("ids", T.ArrayType(T.IntegerType())), ("ends", T.ArrayType(T.IntegerType())), *([(decoded, T.StringType())] if decoded else [])]
    docs = docs.drop(*(name for name, _ in added if name != text))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c != decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in slices(batches, text, 1 << 20):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            ids = [encoder.ids(t) for t in texts]
            ends = [encoder.spans(t, i).astype(np.int32) for t, i in zip(texts, ids, strict=True)]
            new = [pa.array(ids, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int32()))]
            if decoded:
                new.append(pa.array([_decode(encoder.library, i.tolist()) for i in ids], pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *new], [*names, *(name for name, _ in added)])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in names), *(T.StructField(*field) for field in added)]))


def decode_pieces(rows: DataFrame, model: bytes, *, decoded: str = "decoded") -> DataFrame:
    """Add the text that the library makes of ``ids``; null ids decode to an empty text."""
    rows = rows.drop(decoded)
    shared = rows.sparkSession.sparkContext.broadcast(model)
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder_of(shared.value).library
        for batch in batches:
            for part in (batch.slice(k, 200) for k in range(0, batch.num_rows, 200)):
                texts = [_decode(library, ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*names, decoded])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(decoded, T.StringType())]))


def digest_pieces(docs: DataFrame, model: bytes, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode each text in one task and keep only lengths and digests of both results.

    ``covered`` tells whether the spans of the pieces end with the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, covered boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        written = np.array([b"%d," % k for k in range(encoder.library.vocab_size())])
        for batch in slices(batches, "text"):
            rows = []
            for value in batch.column("text").to_pylist():
                value = value or ""
                ids = encoder.ids(value)
                ends = encoder.spans(value, ids)
                listed = written[ids].tobytes().replace(b"\0", b"")[:-1]
                decoded = encoder.library.decode(ids.tolist()) if len(ids) else ""
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(), not len(ids) or int(ends[-1]) == len(value.encode())))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *(pa.array(c) for c in zip(*rows, strict=True))], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "covered"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, kind)


def read_model(tokenizer_dir: str | None = None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document into pieces and back, and give the number of pieces and digests of ids and text."""
    return digest_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), read_model(tokenizer_dir))
