"""Remove passages that an earlier document, or an earlier place, has too.

Every three consecutive lines form a window, and so does each long line, and each whole
text of one or two lines. Windows are compared by hash over the
whole corpus; the first occurrence of each stays, and every line that a later
occurrence covers goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.scratch import written

LINES = 3
#: A line of more than 50 words.
LONG_LINE = r"^\s*+(?:\S++\s++){50}\S"


def repeated_windows(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with later occurrences: where those windows begin, from 0, and how many lines they have."""
    lines, count = F.col("lines"), F.size("lines")

    def window(place: Column, size: int) -> Column:
        own = [F.get(lines, place + j) for j in range(size)]
        # Two hashes, since one of 64 bits would make strangers equal in a very large corpus.
        return F.struct(place.alias("place"), F.lit(size).alias("size"), F.xxhash64(*own).alias("a"), F.xxhash64(F.lit("second"), *own).alias("b"))

    places = F.sequence(F.lit(0), count - 1)
    long = F.filter(places, lambda k: F.get(lines, k).rlike(LONG_LINE))
    whole = F.when(count == 1, F.array(window(F.lit(0), 1))).when(count == 2, F.array(window(F.lit(0), 2)))
    runs = F.transform(F.slice(places, F.lit(1), F.greatest(count - LINES + 1, F.lit(0))), lambda k: window(k, LINES))
    hashes = F.concat(F.coalesce(whole, runs), F.transform(long, lambda k: window(k, 1)))
    # An empty text has nothing to lose.
    split = docs.where(F.col(text) != "").select(F.col(doc_id).alias("doc_id"), F.split(F.col(text), "\n", -1).alias("lines"))
    windows = written(split.select("doc_id", F.explode(hashes).alias("w")).select("doc_id", "w.*"), "line-windows")
    # Written, so that both sides of the join are dealt out anew and a very common window is split over tasks.
    first = written(windows.groupBy("a", "b").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")).where("n > 1").select("a", "b", "first"), "repeated-windows")
    later = windows.join(first, ["a", "b"]).where("not (doc_id <=> first.doc_id and place = first.place)")
    return later.groupBy("doc_id").agg(F.collect_set(F.struct("place", "size")).alias("places"))


def remove_repeated_lines(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", n_lines: str = "n_lines", n_removed: str = "n_removed") -> DataFrame:
    """The documents with later occurrences cut from their text, and how many lines they had and lost.

    Columns of those two names are replaced. A null text stays null and has no
    lines. Ids must tell documents apart:
    rows that repeat an id count as one document and lose the same lines.
    """
    docs = docs.drop(n_lines, n_removed)
    columns, id_name, places_name = docs.columns, "window_doc", "window_places"
    while {id_name, places_name} & set(columns):
        id_name, places_name = id_name + "_", places_name + "_"
    places = written(repeated_windows(docs, doc_id=doc_id, text=text), "later-windows").toDF(id_name, places_name)
    # The places grow with the corpus, so they are dealt out at every size and never broadcast.
    joined = docs.join(places.hint("merge"), docs[doc_id] == places[id_name], "left").drop(id_name)
    at = columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, had, lost = batch.column(at).to_pylist(), [], []
            for k, begins in enumerate(batch.column(places_name).to_pylist()):
                lines = texts[k].split("\n") if texts[k] is not None else []
                covered = {w["place"] + j for w in begins or () for j in range(w["size"])}
                if covered:
                    texts[k] = "\n".join(line for j, line in enumerate(lines) if j not in covered)
                had.append(len(lines))
                lost.append(len(covered))
            out = [pa.array(texts, pa.string()) if c == text else batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*out, pa.array(had, pa.int64()), pa.array(lost, pa.int64())], [*columns, n_lines, n_removed])

    return joined.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(n_lines, T.LongType()), T.StructField(n_removed, T.LongType())]))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occur earlier in the corpus."""
    return remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
