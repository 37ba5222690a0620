"""Routing requests to model versions, A/B arms and fallback answers.

The registries (applications, links, versions, tests) are small and change
at a few instants. They are first turned into a routing timeline: per
application, the intervals over which one outcome holds. Routing a request
is then an equi-join on the application name plus a range test on the
arrival time against that small, size-checked, broadcast timeline, so the
large request table is never shuffled for routing, whatever its skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.functions.hashing import hashed_uniform
from sylva.operators.joins import small_side
from sylva.operators.registry import current_versions

ROUTED, DEFAULT, UNKNOWN = "routed", "default", "unknown_app"
# Before every registry instant: routing is also defined for arrivals that
# precede an application's registration.
_EPOCH = "0001-01-01 00:00:00"


def _live(start: Column, end: Column, t: Column) -> Column:
    return (start <= t) & (end.isNull() | (end > t))


def routing_timeline(applications: DataFrame, app_links: DataFrame, model_versions: DataFrame,
                     from_registration: bool = False) -> DataFrame:
    """Per application, maximal intervals ``[valid_from, valid_to)`` with one routing outcome.

    The outcome at instant t: 'unknown_app' once the app is deleted; else the
    link live at t (latest ``linked_at``) and, among its model's versions live
    at t, the latest deployed (then highest version) gives 'routed'; no link or
    no live version gives 'default'. Outcomes change only at registry instants,
    so evaluating them at those instants covers every t.
    """
    apps = applications.dropDuplicates(["app_name"])
    links = app_links.dropDuplicates(["app_name", "linked_at"])
    versions = current_versions(model_versions).select("model_name", "version", "deployed_at", "stopped_at")
    linked_models = links.select("app_name", "model_name").distinct()
    version_instants = linked_models.join(versions, "model_name").select(
        "app_name", F.explode(F.array("deployed_at", "stopped_at")).alias("t"))
    link_instants = links.select("app_name", F.explode(F.array("linked_at", "unlinked_at")).alias("t"))
    app_instants = apps.select("app_name", F.explode(F.array(
        F.lit(_EPOCH).cast("timestamp"), "registered_at", "deleted_at")).alias("t"))
    instants = app_instants.unionByName(link_instants).unionByName(version_instants).where(
        F.col("t").isNotNull()).distinct()

    at = instants.join(apps.select("app_name", "deleted_at", "default_output"), "app_name")
    t = F.col("t")
    lk = links.select(F.col("app_name").alias("_la"), F.col("model_name").alias("_link_model"),
                      "linked_at", "unlinked_at")
    link_at = at.join(lk, (F.col("app_name") == F.col("_la")) & _live(F.col("linked_at"), F.col("unlinked_at"), t),
                      "left")
    link_pick = link_at.groupBy("app_name", "t", "deleted_at", "default_output").agg(
        F.max_by("_link_model", "linked_at").alias("link_model"))
    vs = versions.withColumnRenamed("model_name", "_vm")
    cand = link_pick.join(vs, (F.col("link_model") == F.col("_vm"))
                          & _live(F.col("deployed_at"), F.col("stopped_at"), t), "left")
    pick = cand.groupBy("app_name", "t", "deleted_at", "default_output", "link_model").agg(
        F.max_by("version", F.struct("deployed_at", "version")).alias("model_version"))
    deleted = F.col("deleted_at").isNotNull() & (F.col("deleted_at") <= t)
    status = (F.when(deleted, F.lit(UNKNOWN))
              .when(F.col("model_version").isNotNull(), F.lit(ROUTED)).otherwise(F.lit(DEFAULT)))
    point = pick.select(
        "app_name", "t", status.alias("status"),
        F.when(status == ROUTED, F.col("link_model")).alias("model_name"),
        F.when(status == ROUTED, F.col("model_version")).cast("int").alias("model_version"),
        F.when(status == DEFAULT, F.col("default_output")).alias("default_output"),
    )
    if from_registration:
        reg = apps.select("app_name", "registered_at")
        point = point.join(reg, "app_name").where(F.col("t") >= F.col("registered_at")).drop("registered_at")
    w = Window.partitionBy("app_name").orderBy("t")
    same = ((F.lag("status").over(w).eqNullSafe(F.col("status")))
            & (F.lag("model_name").over(w).eqNullSafe(F.col("model_name")))
            & (F.lag("model_version").over(w).eqNullSafe(F.col("model_version"))))
    starts = point.withColumn("_same", F.coalesce(same, F.lit(False))).where(~F.col("_same"))
    return starts.select(
        "app_name", F.col("t").alias("valid_from"), F.lead("t").over(w).alias("valid_to"),
        "status", "model_name", "model_version", "default_output")


def route_requests(requests: DataFrame, timeline: DataFrame, t: str = "received_at") -> DataFrame:
    """Attach ``status``, ``model_name``, ``model_version`` and ``default_output`` to each request.

    An app name matching no registered app (exactly, case and spaces
    included) gives 'unknown_app'.
    """
    tl = small_side(timeline.withColumnRenamed("app_name", "_app"))
    cond = ((F.col("app_name") == F.col("_app")) & (F.col("valid_from") <= F.col(t))
            & (F.col("valid_to").isNull() | (F.col(t) < F.col("valid_to"))))
    joined = requests.join(tl, cond, "left")
    return joined.withColumn("status", F.coalesce("status", F.lit(UNKNOWN))).drop(
        "_app", "valid_from", "valid_to")


def ab_assign(requests: DataFrame, ab_tests: DataFrame, key: str = "request_id", t: str = "received_at",
              seed: str = "ab", how: str = "inner") -> DataFrame:
    """Requests under an A/B test with ``test_name``, ``arm`` and the arm's ``ab_model``/``ab_version``.

    A request is under a test when the test's app matches exactly and
    ``started_at <= t < ended_at``. The arm comes from a hash of the request
    key alone (its own seed), so every row of a request and every rerun
    lands in the same arm; ratio 0 sends all to B and ratio 1 all to A.
    """
    tests = small_side(ab_tests.withColumnRenamed("app_name", "_app"))
    cond = ((F.col("app_name") == F.col("_app")) & (F.col("started_at") <= F.col(t))
            & (F.col("ended_at").isNull() | (F.col(t) < F.col("ended_at"))))
    joined = requests.join(tests, cond, how)
    is_a = hashed_uniform(seed, F.col(key)) < F.col("ratio_a")
    return joined.withColumns({
        "arm": F.when(F.col("test_name").isNull(), F.lit(None)).when(is_a, F.lit("A")).otherwise(F.lit("B")),
        "ab_model": F.when(is_a, F.col("model_a")).otherwise(F.col("model_b")),
        "ab_version": F.when(is_a, F.col("version_a")).otherwise(F.col("version_b")).cast("int"),
    }).drop("_app", "model_a", "model_b", "version_a", "version_b", "started_at", "ended_at", "ratio_a")
