import os
import sys
import uuid

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from sylva.operators import batch_model, metrics
from sylva.sources.storage import merge_by_key


def test_report_with_never_predicted_class(spark):
    rows = [("a", "a"), ("a", "b"), ("b", "b"), ("c", "b"), ("c", "a")]
    df = spark.createDataFrame(rows, "label string, predicted_label string")
    rep = {r["class"]: r for r in metrics.classification_report(df).collect()}
    assert rep["c"].precision == 0.0 and rep["c"].recall == 0.0 and rep["c"].f1 == 0.0
    assert rep["a"].precision == 0.5 and rep["a"].recall == 0.5
    assert abs(rep["micro avg"].precision - 0.4) < 1e-12 and rep["micro avg"].support == 5
    assert abs(rep["weighted avg"].recall - 0.4) < 1e-12
    acc = metrics.accuracy(df).first()
    assert (acc.n, acc.correct) == (5, 2)


def test_merge_by_key_is_idempotent_and_order_free(spark, scratch):
    rows = [(1, "x", 1), (1, "y", 2), (2, "z", 1)]
    df = spark.createDataFrame(rows, "k long, v string, t long")
    once = merge_by_key(spark, f"{scratch}/a", df, ["k"], "t")
    twice = merge_by_key(spark, f"{scratch}/a", df, ["k"], "t")
    merge_by_key(spark, f"{scratch}/b", df.where("t = 2"), ["k"], "t")
    parts = merge_by_key(spark, f"{scratch}/b", df.where("t = 1"), ["k"], "t")
    want = [(1, "y", 2), (2, "z", 1)]
    for out in (once, twice, parts):
        assert sorted(tuple(r) for r in out.select("k", "v", "t").collect()) == want


# The models below live in this test module, which executors cannot import: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SumModel:
    """A model in the batch form: state loaded once, answers a whole batch."""

    def __init__(self):
        self.calls = 0

    def predict(self, X, names=None):
        return [float(sum(x)) for x in X]


class ShortModel:
    def predict(self, X, names=None):
        return [0.0] * (len(X) - 1)


def test_batch_model_answers_align_with_rows(spark):
    df = spark.createDataFrame([(i, [float(i)] * (i % 5)) for i in range(200)], "i long, v array<double>")
    out = batch_model.apply_batch_model(df.repartition(3), "v", SumModel)
    assert all(r.answer == float(r.i * (r.i % 5)) for r in out.collect())


def test_batch_model_with_wrong_answer_count_fails(spark):
    df = spark.createDataFrame([(i, [1.0]) for i in range(10)], "i long, v array<double>")
    with pytest.raises(Exception):
        batch_model.apply_batch_model(df, "v", ShortModel).collect()


def test_batch_model_loads_once_per_worker(spark, scratch):
    class Logged:
        def __init__(self):
            open(f"{scratch}/{os.getpid()}-{uuid.uuid4().hex}", "w").close()

        def predict(self, X, names=None):
            return [float(os.getpid())] * len(X)

    df = spark.range(64).repartition(16).select(F.array(F.col("id").cast("double")).alias("v"))
    workers = {int(r.answer) for r in batch_model.apply_batch_model(df, "v", Logged).collect()}
    assert sorted(int(name.split("-")[0]) for name in os.listdir(scratch)) == sorted(workers)


def test_failing_row_keeps_the_answers_of_others(spark):
    df = spark.createDataFrame([(i, [1.0 / (i + 1)] if i != 7 else []) for i in range(20)], "i long, v array<double>")
    out = batch_model.apply_batch_model(df.coalesce(1), "v", lambda X: [x[0] for x in X], error="why").collect()
    assert {r.i: r.answer for r in out} == {i: 1.0 / (i + 1) if i != 7 else None for i in range(20)}
    assert [r.i for r in out if r.why] == [7]
