"""Failed requests answered again, and a retrained model judged against the live one. All tables are made up for the tests."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sylva.operators import training
from sylva.operators.serving import final_replies
from sylva.plans import promotion, replays
from sylva.sources.tables import APP_LINKS, APPLICATIONS, FOREST_NODES, MODEL_VERSIONS, REPLIES, REQUESTS, SPECIMENS

START = datetime(2026, 3, 2)
NAMES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def node(model, k, feature=None, threshold=None, left=None, right=None, counts=(0.0, 0.0)):
    return (model, 1, 0, 1.0, k, feature, threshold, left, right, list(counts), None)


@pytest.fixture()
def write(spark, scratch):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")

    version = lambda model, kind, names, labels: (model, 1, kind, "doubles", names, labels, None, "", START, None, START)
    table("model_versions", [version("iris-rf", "forest", NAMES, ["short", "long"]), version("bare", "forest", NAMES, ["short", "long"]),
                             version("sum", "sum", None, None)], MODEL_VERSIONS)
    # Petals of up to 2.5 are short.
    table("forest_nodes", [node("iris-rf", 0, 2, 2.5, 1, 2, (5.0, 5.0)), node("iris-rf", 1, counts=(5.0, 0.0)), node("iris-rf", 2, counts=(0.0, 5.0))], FOREST_NODES)
    return table


def test_failed_requests_are_answered_once(spark, scratch, write):
    apps = ("flowers", "totals", "bare", "unlinked")
    write("applications", [(a, "doubles", "none", 1000, START, None) for a in apps] + [("gone", "doubles", "none", 1000, START, START + timedelta(days=1))], APPLICATIONS)
    write("app_links", [(a, m, START, None) for a, m in (("flowers", "iris-rf"), ("totals", "sum"), ("bare", "bare"))], APP_LINKS)
    bodies = {1: ("flowers", '{"input":[1,1,2,1]}'), 2: ("flowers", "[[1,1,2,1],[1,1,3,1]]"), 3: ("flowers", '{"input":[1,2]}'), 4: ("totals", '{"input":[1,2.5]}'),
              5: ("bare", '{"input":[1,1,2,1]}'), 6: ("unlinked", "broken"), 7: ("gone", "broken"), 8: ("flowers", '{"input":[1,1,2,1]}'), 9: ("flowers", None)}
    requests = [(i, app, None, None, START, None, body) for i, (app, body) in bodies.items()]
    write("requests", [*requests, requests[0]], REQUESTS)
    reply = lambda i, attempt, status: (i, attempt, None, None, START, 5, status, None)
    write("replies", [reply(2, 1, "ok"), reply(2, 2, "timeout"), reply(3, 1, "error"), reply(8, 1, "error"), reply(8, 2, "ok"), reply(8, 2, "ok")], REPLIES)
    want = {(1, 1, "answered", "iris-rf", 1, ("short",)), (2, 3, "answered", "iris-rf", 1, ("short", "long")), (3, 2, "invalid", None, None, None),
            (4, 1, "answered", "sum", 1, ("3.5",)), (5, 1, "default", None, None, None), (6, 1, "default", None, None, None),
            (7, 1, "unknown_app", None, None, None), (9, 1, "invalid", None, None, None)}
    for _ in range(2):  # the second run finds the replies of the first
        rows = replays.replay_failed_requests(spark, scratch).collect()
        assert len(rows) == len(want)
        assert {(r.request_id, r.attempt, r.outcome, r.model_name, r.model_version, r.answers and tuple(r.answers)) for r in rows} == want
        log = replays.reply_log(spark, scratch)
        assert log.count() == 6 + 3
        assert {r.request_id for r in final_replies(log).where("status = 'ok'").collect()} == {1, 2, 4, 8}


@pytest.mark.parametrize("live", [True, False])
def test_a_candidate_is_registered_only_where_it_is_better(spark, scratch, write, live):
    rows = []
    for k in range(200):
        petal = 1.0 + k % 2 * 3
        after = k >= 120
        rows.append((k, "site", promotion.CUTOFF.replace(tzinfo=None) + timedelta(hours=k if after else k - 200), "5.1", "3.0", str(petal), str(0.1 * (k % 7)), " short" if petal < 2 else "long", None))
    rows += [rows[0], (500, "site", START, "?", "3.0", "1.0", "1.0", "short", None), (501, "site", START, "5", "3.0", "1.0", "1.0", None, None)]
    write("specimens", rows, SPECIMENS)
    if not live:
        stopped = spark.read.parquet(f"{scratch}/model_versions.parquet").withColumns({"stopped_at": F.lit(START + timedelta(days=1)), "updated_at": F.lit(START + timedelta(days=1))}).collect()
        spark.createDataFrame(stopped, MODEL_VERSIONS).write.mode("append").parquet(f"{scratch}/model_versions.parquet")
    for _ in range(2):
        got = promotion.retrain_and_promote(spark, scratch).first()
        assert (got.n_train, got.n_test, got.candidate_accuracy) == (120, 80, 1.0)
        # Both are always right, so the live version stays.
        assert tuple(got)[2:4] + tuple(got)[5:] == ((1, 1.0, False, None) if live else (None, None, True, 2))


def test_a_forest_of_two_classes_scores_after_an_observed_query(spark):
    spark.range(3).observe("seen", F.count("*").alias("n")).collect()
    rows = spark.createDataFrame([(float(k % 2), 1.0, 2.0, k / 7, "long" if k % 2 else "short") for k in range(40)], [*NAMES, "label"])
    model = training.fit_recipe(training.unfitted_recipe(NAMES), rows)
    assert model.transform(rows.withColumnRenamed("label", "truth")).where("predicted_label = truth").count() == 40
