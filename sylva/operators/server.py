"""The batch and streaming form of a prediction endpoint.

A :class:`Server` is built once per job from the registries: the routing
timeline, the A/B tests, and a table of model versions with their packed
forests. ``serve`` then turns any DataFrame of requests, a table or a
micro-batch, into one reply record per request: route (A/B arm first),
decode, join the model version, validate the row width, and score every row
of the request inside its own array, so answers stay in row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.functions.vectors import vector_sum
from sylva.operators import payloads, routing
from sylva.operators.cleaning import FEATURES
from sylva.operators.forest import VERSION_KEY, feature_order, forest_labels, load_forests
from sylva.operators.joins import materialize, small_side
from sylva.operators.registry import current_versions

ANSWERED, INVALID = "answered", "invalid"
REPLY_COLUMNS = ("request_id", "app_name", "status", "model_name", "model_version", "answers", "default_output")


class Server:
    """Routing and scoring state shared by every batch a job serves.

    With ``default_without_forest``, an application whose forest lacks nodes, feature names or class
    labels answers with its default output.
    """

    def __init__(self, applications: DataFrame, app_links: DataFrame, model_versions: DataFrame,
                 ab_tests: DataFrame, forest_nodes: DataFrame, client_order=FEATURES,
                 default_without_forest: bool = False):
        self.timeline = materialize(routing.routing_timeline(applications, app_links, model_versions))
        self.ab_tests = materialize(ab_tests)
        self.client_order = list(client_order)
        forests = load_forests(forest_nodes, model_versions)
        same_features = F.array_sort("feature_names") == F.array_sort(F.array(*[F.lit(n) for n in self.client_order]))
        forests = forests.where(same_features).withColumn("client_places", feature_order(self.client_order))
        self.labels = forest_labels(forests)
        nodes = F.aggregate("trees", F.lit(1), lambda n, t: n + F.size(t["left"]))
        self.models = small_side(
            current_versions(model_versions).select(*VERSION_KEY, "kind").join(forests, VERSION_KEY, "left")
            .withColumnRenamed("version", "model_version"), rows=F.sum(F.coalesce(nodes, F.lit(1))))
        if default_without_forest:
            lacking = self.models.where((F.col("kind") == "forest") & (F.col("trees").isNull() | F.col("class_labels").isNull()))
            lacking = lacking.select("model_name", "model_version", F.lit(True).alias("_lacking"))
            timeline = self.timeline.join(lacking, ["model_name", "model_version"], "left")
            self.timeline = materialize(timeline.withColumn("status", F.when(F.col("_lacking"), F.lit(
                routing.DEFAULT)).otherwise(F.col("status"))).drop("_lacking"))

    def serve(self, requests: DataFrame) -> DataFrame:
        """One reply record per request (``REPLY_COLUMNS``) plus its decode ``error``."""
        reqs = requests.select("request_id", "app_name", "received_at", "body")
        routed = routing.route_requests(reqs, self.timeline)
        arms = routing.ab_assign(routed, self.ab_tests, how="left")
        under_test = F.col("arm").isNotNull() & (F.col("status") != routing.UNKNOWN)
        arms = arms.withColumns({
            "model_name": F.when(under_test, F.col("ab_model")).otherwise(F.col("model_name")),
            "model_version": F.when(under_test, F.col("ab_version")).otherwise(F.col("model_version")),
            "status": F.when(under_test, F.lit(routing.ROUTED)).otherwise(F.col("status")),
            "default_output": F.when(under_test, F.lit(None)).otherwise(F.col("default_output")),
        })
        decoded = payloads.decode_bodies(arms, self.client_order)
        decoded = decoded.join(self.models, ["model_name", "model_version"], "left")
        wrong_width = (F.col("kind") == "forest") & ~F.forall("matrix", lambda r: F.size(r) == len(self.client_order))
        error = F.when(F.col("error").isNotNull(), F.col("error")).when(
            F.coalesce(wrong_width, F.lit(False)), F.lit("bad_width"))
        checked = decoded.withColumn("error", error)
        status = (F.when(F.col("status") == routing.UNKNOWN, F.lit(routing.UNKNOWN))
                  .when(F.col("status") == routing.DEFAULT, F.lit(routing.DEFAULT))
                  .when(F.col("error").isNotNull(), F.lit(INVALID)).otherwise(F.lit(ANSWERED)))
        served = checked.withColumn("status", status)
        # Frame rows arrive in the clients' feature order and are bound by name;
        # positional rows are bound in the model's own declared order.
        own_places = F.transform("feature_names", lambda n, k: k)
        places = F.when(F.col("shape") == "frame", F.col("client_places")).otherwise(own_places)
        by_forest = (F.col("status") == ANSWERED) & (F.col("kind") != "sum") & F.col("num_classes").isNotNull()
        served = served.withColumn("labels", self.labels(F.when(by_forest, F.col("matrix")), places, F.col("model_version")))
        answers = F.when(F.col("kind") == "sum", F.transform("matrix", lambda r: vector_sum(r).cast("string"))).when(
            by_forest, F.col("labels"))
        routed_model = F.col("status").isin(INVALID, ANSWERED)
        return served.select(
            "request_id", "app_name", "status",
            F.when(routed_model, F.col("model_name")).alias("model_name"),
            F.when(routed_model, F.col("model_version")).cast("int").alias("model_version"),
            F.when(F.col("status") == ANSWERED, answers).alias("answers"),
            F.when(F.col("status") == routing.DEFAULT, F.col("default_output")).alias("default_output"),
            "error",
        )
