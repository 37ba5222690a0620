"""Reports on request bodies of all shapes. The tables are made up for the tests."""

from datetime import datetime, timedelta

import pytest

from sylva.operators.cleaning import FEATURES
from sylva.plans import requests
from sylva.sources.tables import REQUESTS, SPECIMENS

START = datetime(2026, 3, 2)
FRAME = '{"schema":{"fields":[%s]},"rows":[[4,3,2,1],[8,7,6,5]]}' % ",".join('{"name":"%s"}' % n for n in reversed(FEATURES))


@pytest.fixture()
def folder(spark, scratch):
    bodies = [("flowers", FRAME), ("flowers", '{"input":[3,4,5,6]}'), ("flowers", '{"input":[1]}'), ("flowers", "broken"), (requests.SUM_APP, "[[1,2,3,4]]")]
    rows = [(i, app, None, None, START + timedelta(hours=i), None, body) for i, (app, body) in enumerate(bodies)]
    spark.createDataFrame([*rows, rows[0]], REQUESTS).write.parquet(f"{scratch}/requests.parquet")
    specimens = [(i, "site", START, *[str(v)] * 4, "kind", None) for i, v in enumerate((1.0, 3.0))]
    spark.createDataFrame(specimens, SPECIMENS).write.parquet(f"{scratch}/specimens.parquet")
    return scratch


def _parses(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


def test_sizes_come_from_one_decoding(spark, folder):
    sizes = requests.request_size_profile(spark, folder)
    assert _parses(sizes) == 1
    assert {r.app_name: (r.n_requests, r.total_rows, r.n_multi) for r in sizes.collect()} == {"flowers": (4, 4, 1), requests.SUM_APP: (1, 1, 0)}


def test_drift_comes_from_one_decoding(spark, folder):
    drift = requests.feature_drift(spark, folder)
    assert _parses(drift) == 1
    assert {r.feature: (r.week, r.n, r["mean"], r["shift"]) for r in drift.collect()} == {
        name: (0, 3, 3.0 + k, 1.0 + k) for k, name in enumerate(FEATURES)}
