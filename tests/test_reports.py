"""Reports on small tables whose results were worked out by hand. All rows are made up for the tests."""

from datetime import date, datetime, timedelta

from sylva.plans import replies, specimens

AT = datetime(2026, 3, 2, 12)


def _save(spark, folder, table, schema, rows):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{table}.parquet")


def _by(df, *key):
    return {tuple(r[k] for k in key): tuple(v for c, v in r.asDict().items() if c not in key) for r in df.collect()}


def test_site_export_quality(spark, scratch):
    _save(spark, scratch, "specimens",
          "specimen_id long, site string, collected_at timestamp, sepal_length string, sepal_width string, "
          "petal_length string, petal_width string, species string, notes string",
          [(1, "bog", AT, "1", "2", "3", "4", "reed", None),
           (1, "bog", AT, "1", "2", "3", "4", "reed", None),
           (2, "bog", AT, "x", "y", "3", "4", "reed", None),
           (3, "bog", AT, "1", "2", "3", "4 cm", " ", None),
           (4, "bog", AT, "1", "2", None, "", None, None),
           (5, None, AT, " 1\t", "2", "3", "4", "moss", None)])
    got = _by(specimens.site_export_quality(spark, scratch), "site")
    assert got == {("bog",): (4, 0.75, 0.25, 0.0, 0.25, 0.25, 0.5), (None,): (1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)}


def _serving_tables(spark, folder):
    _save(spark, folder, "requests",
          "request_id long, app_name string, client_id string, sent_at timestamp, received_at timestamp, "
          "content_type string, body string",
          [(i, "app" if i < 7 else "stranger", "c", AT, AT + timedelta(seconds=i), "json", "[1]")
           for i in (1, 2, 3, 4, 5, 6, 6, 7)])
    reply = lambda i, attempt, model, us, status: (i, attempt, model, 1, AT, us, status, "x")
    _save(spark, folder, "replies",
          "request_id long, attempt int, model_name string, model_version int, replied_at timestamp, "
          "latency_us long, status string, output string",
          [reply(1, 1, "old", 100, "ok"), reply(1, 1, "old", 100, "ok"), reply(2, 1, "new", 101, "ok"),
           reply(3, 1, "old", 5, "error"), reply(3, 2, "new", 9, "ok"), reply(4, 1, "other", None, "timeout"),
           reply(5, 1, "old", 7, "ok"), reply(5, 2, "old", 8, "error"), reply(7, 1, "old", 1, "ok")])


def test_slo_violation_rate(spark, scratch):
    _serving_tables(spark, scratch)
    _save(spark, scratch, "applications", "app_name string, default_output string, slo_micros long", [("app", "none", 100)])
    row, = replies.slo_violation_rate(spark, scratch).collect()
    assert (row.app_name, row.day) == ("app", date(2026, 3, 2))
    assert (row.n_requests, row.n_in_time, row.n_slow, row.n_failed, row.n_missing) == (6, 2, 1, 2, 1)
    assert abs(row.violation_rate - 4 / 6) < 1e-12


def test_ab_observed_split_keeps_tests_without_requests(spark, scratch):
    _serving_tables(spark, scratch)
    _save(spark, scratch, "ab_tests",
          "test_name string, app_name string, model_a string, version_a int, model_b string, version_b int, "
          "ratio_a double, started_at timestamp, ended_at timestamp",
          [("now", "app", "old", 1, "new", 1, 0.5, AT + timedelta(seconds=2), None),
           ("idle", "nobody", "old", 1, "new", 1, 0.9, AT, None)])
    got = _by(replies.ab_observed_split(spark, scratch), "test_name")
    assert got == {("now",): (0.5, 5, 2, 1, 2, 2 / 3), ("idle",): (0.9, 0, 0, 0, 0, None)}


def test_unanswered_requests(spark, scratch):
    _serving_tables(spark, scratch)
    assert [r.request_id for r in replies.unanswered_requests(spark, scratch).collect()] == [6]
