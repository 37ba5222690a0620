"""Decoding and encoding JSON prediction payloads, one request per row.

Positional bodies that hold plain numbers only, nearly all of most logs, are
read a batch at a time with Arrow. All others are parsed into Spark's ``VARIANT``
type, with every shape and element check. A request is decoded into one
matrix (``array<array<double>>``) or one error; rows are exploded only when
a job needs them one per row, so per-request work (scoring every row of a
request, packing the answers) needs no shuffle.

Positional shapes: ``{"input": [..]}``, ``{"data": {"ndarray": [[..], ..]}}``
and a bare matrix ``[[..], ..]``, each optionally behind one ``json=``
prefix. Frames: ``{"schema": {"fields": [{"name": ..}, ..]}, "rows": [[..], ..]}``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The type of an array of numbers, or of an empty one, as ``schema_of_variant`` names it.
NUMBERS = r"ARRAY<(VOID|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))>"

BAD_JSON, BAD_SHAPE, BAD_ELEMENT, EMPTY = "bad_json", "bad_shape", "bad_element", "empty"
BAD_FIELD, BAD_WIDTH = "bad_field", "bad_width"

# Positional bodies of rows with at least one number, each without an exponent and exact as a decimal of 38 digits.
_NUMBER = r"\s*-?(?:0|[1-9][0-9]{0,16})(?:\.[0-9]{1,21})?\s*"
_ROW = rf"\s*\[{_NUMBER}(?:,{_NUMBER})*\]\s*"
_ROWS = rf"\s*\[{_ROW}(?:,{_ROW})*\]\s*"
_PLAIN = (rf'^(?:json=)?(?:\s*\{{\s*"input"\s*:{_ROW}\}}\s*|\s*\{{\s*"data"\s*:\s*\{{\s*"ndarray"\s*:{_ROWS}\}}\s*\}}\s*|{_ROWS})$'
          ).replace(r"\s", r"[ \t\r\n]")


def _whole(body: Column) -> Column:
    """The body, without one leading ``json=``, parsed as a field of an object.

    The parser stops after the first whole value. Text behind it would go unnoticed, so
    the object has a last field that must be there too.
    """
    text = F.regexp_replace(body, "^json=", "")
    return F.try_parse_json(F.concat(F.lit('{"body":'), text, F.lit(',"closed_after_body":true}')))


def _value(whole: Column) -> Column:
    return F.when(_get(whole, "$.closed_after_body", "boolean"), _get(whole, "$.body"))


def parse_body(body: Column) -> Column:
    """Strip one leading ``json=`` and parse; null for a null, empty or malformed body."""
    return _value(_whole(body))


def _get(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, however many later filters and columns use them."""
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(*[c for c in df.columns if c not in columns], F.inline(F.array(row)))


def _parsed(df: DataFrame, body: str) -> DataFrame:
    return df.withColumn("_whole", _whole(F.col(body))).withColumn("_v", _value(F.col("_whole"))).drop("_whole")


def _split(texts: pa.Array, by: str) -> tuple[np.ndarray, pa.Array]:
    """How many parts each text has, and all parts."""
    parts = pc.split_pattern(texts, by)
    return pc.list_value_length(parts).to_numpy(), parts.flatten()


def _lists(lengths: np.ndarray, values: pa.Array, missing: np.ndarray | None = None) -> pa.Array:
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=None if missing is None else pa.array(missing))


def plain_matrices(bodies: pa.Array) -> pa.Array:
    """The matrix of each positional body that holds plain numbers only; null for any other body."""
    plain = pc.match_substring_regex(bodies, _PLAIN).fill_null(False)
    # Such a body has no digits, points or signs but those of its numbers.
    texts = pc.replace_substring_regex(bodies.filter(plain), r"[^-0-9.,\]]+", "")
    row_counts, rows = _split(pc.utf8_rtrim(texts, "]"), "],")
    widths, numbers = _split(rows, ",")
    # A negative zero is a plain zero, as it is for decimals.
    values = pc.add(numbers.cast(pa.float64()), 0.0)
    plain = plain.to_numpy(zero_copy_only=False)
    lengths = np.zeros(len(bodies), dtype=np.int64)
    lengths[plain] = row_counts
    return _lists(lengths, _lists(widths, values), ~plain)


def _lacks_number(matrix: Column) -> Column:
    """Whether a matrix is null or has a row or an element that is."""
    return F.coalesce(F.exists(F.flatten(matrix), lambda e: e.isNull()), F.lit(True))


def body_shape(v: Column) -> Column:
    """'vector', 'matrix', 'bare', 'frame', or null for no known shape."""
    def has(path: str) -> Column:
        return _get(v, path).isNotNull()

    return (F.when(has("$.input"), F.lit("vector"))
            .when(has("$.schema") & has("$.rows"), F.lit("frame"))
            .when(has("$.data.ndarray"), F.lit("matrix"))
            .when(F.schema_of_variant(v).startswith("ARRAY"), F.lit("bare")))


def decode_positional(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``shape``, ``matrix`` (array<array<double>>) and ``error`` for positional bodies.

    Frames get shape 'frame' and no matrix; decode them with :func:`decode_frame`, or all
    bodies at once with :func:`decode_bodies`.
    """
    shape, values, kind, plain = F.col("shape"), F.col("_values"), F.col("_kind"), F.col("_plain")
    # Spark repeats a deterministic function in each filter and column that uses its result; this one shall run once.
    read = F.arrow_udf(plain_matrices, "array<array<double>>").asNondeterministic()
    d = df.withColumn("_plain", read(F.col(body))).withColumn("_other", F.when(plain.isNull(), F.col(body)))
    d = _parsed(d, "_other").withColumn("shape", F.when(plain.isNull(), body_shape(F.col("_v")))
                                        .when(F.contains(F.col(body), F.lit('"input"')), F.lit("vector"))
                                        .when(F.contains(F.col(body), F.lit('"ndarray"')), F.lit("matrix")).otherwise(F.lit("bare")))
    d = d.withColumn("_values", F.when(shape == "vector", _get(F.col("_v"), "$.input"))
                     .when(shape == "matrix", _get(F.col("_v"), "$.data.ndarray")).when(shape == "bare", F.col("_v")))
    # One look at the type of the whole value tells whether it holds numbers only.
    d = d.withColumn("_kind", F.schema_of_variant(values))
    d = d.withColumn("_matrix", F.when((shape == "vector") & kind.rlike(f"^{NUMBERS}$"), F.array(_get(values, "$", "array<double>")))
                     .when((shape != "vector") & kind.rlike(f"^ARRAY<{NUMBERS}>$"), _get(values, "$", "array<array<double>>")))
    no_rows = (shape != "vector") & (kind == "ARRAY<VOID>") & (F.size(_get(values, "$", "array<variant>")) == 0)
    d = d.withColumn("_error", F.when(plain.isNotNull(), F.lit(None))
                     .when(F.col("_v").isNull(), F.lit(BAD_JSON))
                     .when(shape.isNull(), F.lit(BAD_SHAPE))
                     .when(shape == "frame", F.lit(None))
                     .when(~kind.startswith("ARRAY"), F.lit(BAD_SHAPE))
                     .when(no_rows, F.lit(EMPTY))
                     .when(_lacks_number(F.col("_matrix")), F.lit(BAD_ELEMENT)))
    matrix = F.coalesce(plain, F.when(F.col("_error").isNull(), F.col("_matrix")))
    return _once(d, shape=shape, error=F.col("_error"), matrix=matrix).drop("_plain", "_other", "_values", "_kind", "_matrix", "_error")


def decode_frame(df: DataFrame, names: Sequence[str], body: str = "body") -> DataFrame:
    """Add ``matrix`` (cells reordered to ``names``) and ``error`` for frame bodies.

    Cells are matched to names through the frame's own field list, so field
    order does not matter. Errors, first that applies: 'bad_field' (a named
    field missing, repeated or unknown), 'bad_width', 'bad_element', 'empty'.
    """
    d = df if "_v" in df.columns else _parsed(df, body)
    given, rows, cells = F.col("_names"), F.col("_rows"), F.col("_cells")
    d = d.withColumn("_names", _get(F.col("_v"), "$.schema.fields", "array<struct<name:string>>")["name"])
    d = d.withColumn("_rows", _get(F.col("_v"), "$.rows"))
    d = d.withColumn("_cells", F.when(F.schema_of_variant(rows).rlike(f"^ARRAY<{NUMBERS}>$"), _get(rows, "$", "array<array<double>>")))
    wanted = F.array(*[F.lit(n) for n in names])
    names_ok = (given.isNotNull() & (F.size(given) == len(names)) & (F.size(F.array_distinct(given)) == len(names))
                & (F.size(F.array_intersect(given, wanted)) == len(names)))
    # Rows that hold more than numbers are looked at one by one: a wrong width comes before a bad element.
    loose = _get(rows, "$", "array<variant>")
    loose_ok = F.forall(loose, lambda r: F.coalesce(F.size(_get(r, "$", "array<variant>")) == len(names), F.lit(False)))
    error = (F.when(~names_ok, F.lit(BAD_FIELD))
             .when(_lacks_number(cells), F.when(F.size(loose) == 0, F.lit(EMPTY)).when(loose_ok, F.lit(BAD_ELEMENT)).otherwise(F.lit(BAD_WIDTH)))
             .when(~F.forall(cells, lambda r: F.size(r) == len(names)), F.lit(BAD_WIDTH)))
    d = d.withColumn("_places", F.array(*[F.array_position(given, n).cast("int") - 1 for n in names])).withColumn("_error", error)
    matrix = F.when(F.col("_error").isNull(), F.transform(cells, lambda r: F.transform("_places", lambda p: F.get(r, p))))
    return _once(d, error=F.col("_error"), matrix=matrix).drop("_names", "_rows", "_cells", "_places", "_error")


def decode_bodies(df: DataFrame, names: Sequence[str], body: str = "body") -> DataFrame:
    """Add ``shape``, ``matrix`` and ``error`` for bodies of any shape; the cells of frames come in the order of ``names``."""
    d = decode_positional(df, body).withColumnsRenamed({"error": "_other_error", "matrix": "_other_matrix"})
    is_frame = F.col("shape").eqNullSafe("frame")
    d = decode_frame(d.withColumn("_v", F.when(is_frame, F.col("_v"))), names, body)
    return d.withColumns({
        "error": F.when(is_frame, F.col("error")).otherwise(F.col("_other_error")),
        "matrix": F.when(is_frame, F.col("matrix")).otherwise(F.col("_other_matrix")),
    }).drop("_v", "_other_error", "_other_matrix")


def explode_rows(df: DataFrame, keep: Sequence[str], matrix: str = "matrix") -> DataFrame:
    """One row per matrix row with ``row_idx``; a request with an error keeps one row with nulls."""
    exploded = df.select(*keep, "error", F.posexplode_outer(F.when(F.col("error").isNull(), F.col(matrix))).alias(
        "row_idx", "features"))
    return exploded.withColumn("row_idx", F.col("row_idx").cast("int"))


def bind_positional(df: DataFrame, names: Sequence[str], array_col: str = "features") -> DataFrame:
    """Value i of the array becomes column ``names[i]`` as a double."""
    return df.withColumns({n: F.get(F.col(array_col), i).cast("double") for i, n in enumerate(names)})


def encode_answers(answers: Column) -> Column:
    """A compact JSON array of the answers as strings, in row order."""
    return F.to_json(F.transform(answers, lambda a: a.cast("string")))


def encode_rows(df: DataFrame, key: str, row_idx: str, value: str) -> DataFrame:
    """Pack exploded per-row answers back into one ordered array per request (a shuffle by key)."""
    packed = df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.col(row_idx).alias("i"),
                                                                      F.col(value).alias("v")))).alias("_p"))
    return packed.select(key, F.transform("_p", lambda p: p["v"]).alias("answers"))
