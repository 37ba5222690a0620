import datetime as dt

from pyspark.sql import functions as F

from sylva.operators import routing
from sylva.sources.tables import AB_TESTS, APP_LINKS, APPLICATIONS, MODEL_VERSIONS


def T(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def _registries(spark):
    apps = spark.createDataFrame([
        ("a", "doubles", "-1", 100, T(1), None),
        ("gone", "doubles", "x", 100, T(1), T(5)),
        ("nolink", "doubles", "none", 100, T(1), None),
    ], APPLICATIONS)
    links = spark.createDataFrame([("a", "m", T(2), T(8)), ("a", "n", T(8), None), ("gone", "m", T(2), None)],
                                  APP_LINKS)
    versions = spark.createDataFrame([
        ("m", 1, "forest", "d", None, None, None, "u", T(1), None, T(1)),
        ("m", 1, "forest", "d", None, None, None, "u", T(1), T(4), T(4)),
        ("m", 2, "forest", "d", None, None, None, "u", T(3), None, T(3)),
        ("n", 1, "sum", "d", None, None, None, "u", T(9), None, T(9)),
    ], MODEL_VERSIONS)
    return apps, links, versions


def test_routing_follows_links_versions_and_deletion(spark):
    apps, links, versions = _registries(spark)
    timeline = routing.routing_timeline(apps, links, versions)
    reqs = spark.createDataFrame([
        (1, "a", T(1, 12)), (2, "a", T(2, 12)), (3, "a", T(3, 12)), (4, "a", T(8, 12)), (5, "a", T(9, 12)),
        (6, "gone", T(3)), (7, "gone", T(6)), (8, "nolink", T(3)), (9, "A", T(3)), (10, "a ", T(3)),
    ], "request_id long, app_name string, received_at timestamp")
    got = {r.request_id: (r.status, r.model_name, r.model_version, r.default_output)
           for r in routing.route_requests(reqs, timeline).collect()}
    assert got[1] == ("default", None, None, "-1")
    assert got[2] == ("routed", "m", 1, None)
    assert got[3] == ("routed", "m", 2, None)
    assert got[4] == ("default", None, None, "-1")
    assert got[5] == ("routed", "n", 1, None)
    assert got[6] == ("routed", "m", 2, None)
    assert got[7][0] == "unknown_app"
    assert got[8] == ("default", None, None, "none")
    assert got[9][0] == "unknown_app" and got[10][0] == "unknown_app"


def test_timeline_intervals_are_contiguous(spark):
    apps, links, versions = _registries(spark)
    rows = routing.routing_timeline(apps, links, versions, from_registration=True).where(
        F.col("app_name") == "a").orderBy("valid_from").collect()
    assert rows[0].valid_from == T(1) and rows[-1].valid_to is None
    for prev, nxt in zip(rows, rows[1:]):
        assert prev.valid_to == nxt.valid_from
        assert (prev.status, prev.model_name, prev.model_version) != (nxt.status, nxt.model_name, nxt.model_version)


def test_ab_arms_respect_ratio_edges_and_reruns(spark):
    tests = spark.createDataFrame([
        ("all-a", "x", "ma", 1, "mb", 1, 1.0, T(1), None),
        ("all-b", "y", "ma", 1, "mb", 1, 0.0, T(1), None),
        ("half", "z", "ma", 1, "mb", 2, 0.5, T(1), T(20)),
    ], AB_TESTS)
    reqs = spark.range(30000).select(
        F.col("id").alias("request_id"),
        F.when(F.col("id") < 100, "x").when(F.col("id") < 200, "y").otherwise("z").alias("app_name"),
        F.lit(T(2)).alias("received_at"))
    out = routing.ab_assign(reqs, tests)
    arms = {r.test_name: r for r in out.groupBy("test_name").agg(
        F.avg((F.col("arm") == "A").cast("double")).alias("share"), F.count("*").alias("n")).collect()}
    assert arms["all-a"].share == 1.0 and arms["all-b"].share == 0.0
    assert abs(arms["half"].share - 0.5) < 0.02
    again = routing.ab_assign(reqs.repartition(7), tests)
    assert sorted(out.select("request_id", "arm").collect()) == sorted(again.select("request_id", "arm").collect())
    bad = out.where(((F.col("arm") == "A") & (F.col("ab_model") != "ma"))
                    | ((F.col("arm") == "B") & (F.col("ab_model") != "mb")))
    assert bad.count() == 0
