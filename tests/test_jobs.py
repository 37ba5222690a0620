"""Jobs over the small data set and the odd copy (nulls, repeated rows, repeated keys)."""

import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sylva.operators import cleaning
from sylva.plans import models, replies, requests, specimens, training
from sylva.sources.tables import read_table


def test_validate_marks_exactly_the_training_rows(spark, small_dir):
    v = specimens.validate_inputs(spark, small_dir)
    raw = read_table(spark, small_dir, "specimens")
    assert v.count() == raw.select("specimen_id").distinct().count()
    clean = cleaning.clean_labelled(raw).select("specimen_id")
    usable = v.where(F.col("reason").isNull()).select("specimen_id")
    assert sorted(clean.collect()) == sorted(usable.collect())


def test_split_exact_holds_out_ceil_share(spark, small_dir):
    out = specimens.split_exact(spark, small_dir)
    n = out.count()
    want = math.ceil(Decimal(n) * Decimal("0.33"))
    assert out.where(F.col("split") == "test").count() == want


def test_index_labels_most_frequent_first(spark, small_dir):
    rows = specimens.index_labels(spark, small_dir).orderBy("label_index").collect()
    assert [r.label_index for r in rows] == list(range(len(rows)))
    assert all((a.n, b.label) > (b.n, a.label) or a.n > b.n for a, b in zip(rows, rows[1:]))


def test_scores_are_distributions_and_reports_add_up(spark, small_dir):
    scored = models.score_table(spark, small_dir)
    bad = scored.where(F.abs(F.aggregate("probability", F.lit(0.0), lambda a, x: a + x) - 1) > 1e-9)
    assert bad.count() == 0
    acc = models.accuracy(spark, small_dir).first()
    cm = models.confusion_matrix(spark, small_dir).collect()
    assert sum(r.n for r in cm) == acc.n
    assert sum(r.n for r in cm if r.true_label == r.predicted_label) == acc.correct


def test_every_request_gets_one_reply(spark, small_dir):
    distinct = read_table(spark, small_dir, "requests").select("request_id").distinct().count()
    for job in (requests.route_by_application, requests.serve_request_log, replies.score_with_fallback):
        out = job(spark, small_dir)
        assert out.count() == distinct == out.select("request_id").distinct().count()


def test_training_reaches_accuracy_floor(spark, small_dir):
    row = training.train_evaluate_save_forest(spark, small_dir).first()
    assert row.n_train + row.n_test == row.n_clean and row.num_trees == 10
    assert row.holdout_accuracy >= 0.85
    scored = training.score_with_saved_model(spark, small_dir)
    assert scored.where(F.col("label").isNull()).count() > 0


def _land(spark, small_dir, landing, parts, name="requests"):
    """Write a table as time-ordered chunk files into a landing folder, one folder per chunk."""
    df = read_table(spark, small_dir, name)
    order = "received_at" if name == "requests" else "collected_at"
    ranked = df.withColumn("_chunk", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(f"{landing}/chunk={i:03d}.parquet")
