"""Prepare a table of documents for training, stage by stage.

Each stage takes all that the one before kept, and its result is written before the next
one reads it, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.decontaminate import remove_leaks
from sylva.llm.exact_duplicates import remove_copies
from sylva.llm.language import UNDETERMINED, fit_languages, predict_languages
from sylva.llm.near_duplicates import remove_near_duplicates
from sylva.llm.pieces import encode_pieces, read_model
from sylva.llm.scratch import written


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language: those without a letter go, and a missing label is filled by the predicted one.

    Learns from the labels of the documents themselves; where there are none, they stay missing.
    """
    model = fit_languages(docs)
    if not model.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_languages(docs, model, prediction="_language", score="_language_score").where(F.col("_language") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "_language")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return remove_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return remove_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return remove_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids and where each piece ends, with the text that the ids decode to."""
    return encode_pieces(docs.select("doc_id", "lang", "source", "text"), read_model(), decoded="decoded").drop("text")


STAGES = [
    ("language", keep_languages),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded documents that stay."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
