"""User model code that fails. All vectors are made up for the tests."""

import os
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from sylva.operators import batch_model
from sylva.plans import requests

# Executors cannot import this test module: ship its models by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Picky:
    """Fails on a batch that holds a negative value, and counts how many vectors it is asked about."""

    asked = 0

    def predict(self, X, feature_names=None):
        Picky.asked += len(X)
        if any(x[0] < 0 for x in X):
            raise ValueError(f"negative: {min(x[0] for x in X)}")
        return [x[0] * 2 for x in X]


class Unloadable:
    def __init__(self):
        raise OSError("no such model")


def test_a_failing_batch_is_narrowed_down():
    X = [[float(k)] for k in range(1024)]
    X[300] = [-1.0]
    Picky.asked = 0
    rows = batch_model._by_halves(Picky().predict, X, None, float)
    assert rows == [(None, "negative: -1.0") if k == 300 else (2.0 * k, None) for k in range(1024)]
    assert Picky.asked < 4 * 1024


@pytest.mark.parametrize("parts", [1, 5])
def test_rows_keep_their_answers_whatever_shares_their_batch(spark, parts):
    df = spark.range(200).select("id", F.array(F.when(F.col("id") % 7 == 0, -F.col("id") - 1.0).otherwise(F.col("id") * 1.0)).alias("v"))
    rows = batch_model.apply_batch_model(df.repartition(parts), "v", Picky, error="why").collect()
    assert len(rows) == 200
    for r in rows:
        assert (r.answer, r.why) == ((None, f"negative: {-r.id - 1.0}") if r.id % 7 == 0 else (2.0 * r.id, None))


@pytest.mark.parametrize(("model", "error"), [
    (Unloadable, "no such model"), (lambda X: [None] * len(X), "no answer"), (lambda X: ["x"] * len(X), "could not convert string to float: 'x'"),
    (lambda X: [], "model answered 0 values for a batch of 1")])
def test_every_kind_of_failure_is_a_row_with_its_error(spark, model, error):
    df = spark.createDataFrame([([1.0],), ([2.0],)], "v array<double>")
    assert [(r.answer, r.why) for r in batch_model.apply_batch_model(df, "v", model, error="why").collect()] == [(None, error)] * 2


def test_logged_requests_get_sums_or_errors(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        got = {(r.request_id, r.row_idx): (r.answer, r.error) for r in requests.serve_user_model(spark, folder).collect()}
        rows = requests.decode_requests(spark, folder).where("error is null").collect()
        want = {(r.request_id, r.row_idx): (pytest.approx(sum(r.features)), None) if len(r.features) == 4 else (None, "each input row must hold 4 values") for r in rows}
        assert got == want and {e is None for _, e in got.values()} == {True, False}
