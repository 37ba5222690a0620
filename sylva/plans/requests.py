"""Jobs over the prediction request log: decoding, binding, routing and scoring requests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.vectors import vector_sum
from sylva.operators import cleaning, features, payloads, routing
from sylva.operators.batch_model import apply_batch_model as run_batch_model
from sylva.operators.cleaning import FEATURES
from sylva.operators.forest import VERSION_KEY, feature_order, forest_labels, load_forest, score_forest
from sylva.operators.joins import one_per_key
from sylva.operators.server import REPLY_COLUMNS, Server
from sylva.sources.storage import job_path, write_snapshot
from sylva.sources.tables import read_table

# The sum model's application; every other application sends four values per row.
SUM_APP = "total-echo"
# Clients send positional rows in this order, whatever order the serving model declares.
CLIENT_ORDER = FEATURES


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request_id: redelivered rows are identical copies."""
    return one_per_key(read_table(spark, data_dir, "requests"), "request_id")


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests with ``shape``, ``matrix`` and ``error`` for positional bodies."""
    return payloads.decode_positional(distinct_requests(spark, data_dir))


def decoded_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    d = decoded(spark, data_dir).where(F.col("shape") == "frame").drop("matrix", "error")
    return payloads.decode_frame(d, FEATURES)


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional bodies expanded to one feature row per vector or matrix row; bad bodies as error rows."""
    d = decoded(spark, data_dir).where(F.col("shape").isNull() | (F.col("shape") != "frame"))
    return payloads.explode_rows(d, ["request_id"]).select("request_id", "row_idx", "features", "error")


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame bodies expanded to named feature rows, matched by field name; bad frames as error rows."""
    rows = payloads.explode_rows(decoded_frames(spark, data_dir), ["request_id"])
    return payloads.bind_positional(rows, FEATURES).select("request_id", "row_idx", *FEATURES, "error")


def _positional_rows(spark: SparkSession, data_dir: str, keep: Iterable[str] = ()) -> DataFrame:
    d = decoded(spark, data_dir).where((F.col("shape").isNull() | (F.col("shape") != "frame")))
    rows = payloads.explode_rows(d, ["request_id", "app_name", *keep])
    return rows.where(F.col("error").isNull())


def bound_rows(spark: SparkSession, data_dir: str, keep: Iterable[str] = ()) -> DataFrame:
    """Error-free 4-wide positional rows outside the sum app, named in the clients' order."""
    rows = _positional_rows(spark, data_dir, keep).where(
        (F.col("app_name") != SUM_APP) & (F.size("features") == len(CLIENT_ORDER)))
    return payloads.bind_positional(rows, CLIENT_ORDER)


def bind_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded positional vectors as named, typed columns in the declared client order."""
    return bound_rows(spark, data_dir).select("request_id", "row_idx", *CLIENT_ORDER)


def _sum_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _positional_rows(spark, data_dir).where(F.col("app_name") == SUM_APP)


def feature_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sum model: each decoded vector of the sum application, of any width, summed."""
    return _sum_rows(spark, data_dir).select(
        "request_id", "row_idx", F.size("features").cast("int").alias("n_values"),
        vector_sum(F.col("features")).alias("total"))


class VectorSumModel:
    """A user model in the batch-model form: loads its state once, then answers whole batches."""

    def __init__(self) -> None:
        self.offset = 0.0

    def predict(self, X, feature_names=None):
        return [self.offset + float(sum(x)) for x in X]


def apply_batch_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """User model code run on batches of the sum application's vectors, one answer per row."""
    rows = _sum_rows(spark, data_dir)
    return run_batch_model(rows, "features", VectorSumModel, "answer").select("request_id", "row_idx", "answer")


class FourValueModel:
    """A user model that refuses a whole batch when one of its vectors has the wrong width."""

    def predict(self, X, feature_names=None):
        if any(len(x) != 4 for x in X):
            raise ValueError("each input row must hold 4 values")
        return [float(sum(x)) for x in X]


def serve_user_model(spark: SparkSession, data_dir: str, model: type = FourValueModel) -> DataFrame:
    """User model code that may fail, run on all decoded vectors: an answer or the text of its error for each."""
    rows = run_batch_model(_positional_rows(spark, data_dir).drop("error"), "features", model, "answer", error="error")
    return rows.select("request_id", "row_idx", "answer", "error")


def _forest(spark: SparkSession, data_dir: str, name: str, version: int):
    return load_forest(read_table(spark, data_dir, "forest_nodes"), read_table(spark, data_dir, "model_versions"),
                       name, version)


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """One class name per bound request row, from iris-rf version 2, features bound by name."""
    scored = score_forest(bound_rows(spark, data_dir), _forest(spark, data_dir, "iris-rf", 2), CLIENT_ORDER, labels_only=True)
    return scored.select("request_id", "row_idx", "predicted_label")


def encode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reply per request: iris-rf version 2's labels as a compact JSON array in row order.

    Every row of a request is scored inside its own array, so packing the
    answers back in order needs no shuffle.
    """
    forest = _forest(spark, data_dir, "iris-rf", 2)
    d = decoded(spark, data_dir).where(
        (F.col("shape") != "frame") & F.col("error").isNull() & (F.col("app_name") != SUM_APP)
        & F.forall("matrix", lambda r: F.size(r) == len(CLIENT_ORDER)))
    d = d.withColumns({"model_name": F.lit("iris-rf"), "version": F.lit(2)}).join(
        forest.withColumn("places", feature_order(CLIENT_ORDER)), VERSION_KEY)
    d = d.withColumn("labels", forest_labels(forest)(F.col("matrix"), F.col("places")))
    return d.select("request_id", F.size("matrix").cast("int").alias("n_rows"),
                    payloads.encode_answers(F.col("labels")).alias("reply"))


def fit_transform_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit extract-then-scale on specimens, save the fitted chain, reload it and apply it to request rows."""
    cols = ["petal_length", "petal_width"]
    fit_rows = cleaning.cast_features(cleaning.distinct_specimens(read_table(spark, data_dir, "specimens")), cols)
    fit_rows = fit_rows.where(F.col("petal_length").isNotNull() & F.col("petal_width").isNotNull())
    chain = features.fit_extract_scale(fit_rows, cols, {"petal_length": "scaled_length",
                                                        "petal_width": "scaled_width"})
    path = job_path(spark, data_dir, "models", "petal_scaler")
    chain.write().overwrite().save(path)
    kept = PipelineModel.load(path)
    scaled = kept.transform(bound_rows(spark, data_dir))
    return scaled.select("request_id", "row_idx", "scaled_length", "scaled_width")


def route_by_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request resolved to the model version its application served at arrival, the default, or unknown."""
    timeline = routing.routing_timeline(read_table(spark, data_dir, "applications"),
                                        read_table(spark, data_dir, "app_links"),
                                        read_table(spark, data_dir, "model_versions"))
    routed = routing.route_requests(distinct_requests(spark, data_dir).select("request_id", "app_name",
                                                                              "received_at"), timeline)
    return routed.select("request_id", "app_name", "status", "model_name", "model_version", "default_output")


def ab_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request under an A/B test sent wholly to one arm, with that arm's model."""
    reqs = distinct_requests(spark, data_dir).select("request_id", "app_name", "received_at")
    assigned = routing.ab_assign(reqs, read_table(spark, data_dir, "ab_tests"))
    return assigned.select("request_id", "test_name", "arm", F.col("ab_model").alias("model_name"),
                           F.col("ab_version").alias("model_version"))


def model_version_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application, the intervals over which one routing outcome held."""
    timeline = routing.routing_timeline(read_table(spark, data_dir, "applications"),
                                        read_table(spark, data_dir, "app_links"),
                                        read_table(spark, data_dir, "model_versions"), from_registration=True)
    return timeline.select("app_name", "valid_from", "valid_to", "status", "model_name", "model_version")


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id with how many times it was delivered."""
    reqs = read_table(spark, data_dir, "requests")
    cols = ["app_name", "client_id", "sent_at", "received_at", "content_type", "body"]
    return reqs.groupBy("request_id").agg(*[F.first(c).alias(c) for c in cols],
                                          F.count("*").cast("int").alias("copies"))


def request_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: body lengths, decoded rows per request and very large batches."""
    d = payloads.decode_bodies(distinct_requests(spark, data_dir), FEATURES)
    n_rows = F.when(F.col("error").isNull(), F.size("matrix")).otherwise(0)
    per = d.select("app_name", "body", n_rows.alias("n_rows"))
    return per.groupBy("app_name").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("body").isNull()).alias("n_no_body"),
        F.avg(F.length("body")).alias("mean_body_chars"),
        F.max(F.length("body")).cast("int").alias("max_body_chars"),
        F.sum("n_rows").cast("long").alias("total_rows"),
        F.count_if(F.col("n_rows") > 1).alias("n_multi"),
        F.count_if(F.col("n_rows") > 39).alias("n_large"),
    )


# Weeks of request traffic are counted from this instant (UTC).
DRIFT_ORIGIN = "2026-03-02 00:00:00"


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week by week, how far request features moved from the specimens' means, in reference deviations."""
    ref = cleaning.featured_specimens(read_table(spark, data_dir, "specimens"))
    stats = features.fit_scaler(ref, FEATURES)
    # Frames name their cells; a positional row has them if it is four wide and not for the sum model.
    d = payloads.decode_bodies(distinct_requests(spark, data_dir), CLIENT_ORDER).where(F.col("error").isNull())
    rows = payloads.explode_rows(d, ["received_at", "app_name", "shape"]).where(
        (F.col("shape") == "frame") | ((F.col("app_name") != SUM_APP) & (F.size("features") == len(CLIENT_ORDER))))
    rows = payloads.bind_positional(rows, CLIENT_ORDER)
    seconds = F.unix_micros("received_at") - F.unix_micros(F.lit(DRIFT_ORIGIN).cast("timestamp"))
    week = F.floor(seconds / F.lit(7 * 86400 * 1_000_000)).cast("int")
    long = rows.select(week.alias("week"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in FEATURES])))
    agg = long.groupBy("week", "feature").agg(F.count("v").alias("n"), F.avg("v").alias("mean"))
    ref_mean = F.lit(None).cast("double")
    ref_sd = F.lit(None).cast("double")
    for c, (m, s) in stats.items():
        ref_mean = F.when(F.col("feature") == c, F.lit(m)).otherwise(ref_mean)
        ref_sd = F.when(F.col("feature") == c, F.lit(s)).otherwise(ref_sd)
    return agg.select("week", "feature", "n", "mean", ref_mean.alias("ref_mean"),
                      F.when(ref_sd != 0, (F.col("mean") - ref_mean) / ref_sd).alias("shift"))


def request_server(spark: SparkSession, data_dir: str) -> Server:
    """The serving state for a data set folder's registries, built once per job."""
    return Server(read_table(spark, data_dir, "applications"), read_table(spark, data_dir, "app_links"),
                  read_table(spark, data_dir, "model_versions"), read_table(spark, data_dir, "ab_tests"),
                  read_table(spark, data_dir, "forest_nodes"))


def serve_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of every prediction endpoint: route, decode, validate and score all logged requests.

    Invalid requests go to a quarantine table with their error; reply records go to a reply table.
    """
    replies = request_server(spark, data_dir).serve(distinct_requests(spark, data_dir))
    table = write_snapshot(spark, job_path(spark, data_dir, "tables", "served_replies"), replies)
    write_snapshot(spark, job_path(spark, data_dir, "tables", "invalid_requests"),
                   table.where(F.col("status") == "invalid").select("request_id", "app_name", "error"))
    return table.select(*REPLY_COLUMNS)


# SQL statements of what some of these jobs return, over views named after the tables.
DEDUPE_REQUESTS_SQL = (
    "SELECT request_id, any_value(app_name) AS app_name, any_value(client_id) AS client_id, "
    "any_value(sent_at) AS sent_at, any_value(received_at) AS received_at, "
    "any_value(content_type) AS content_type, any_value(body) AS body, CAST(count(*) AS INTEGER) AS copies "
    "FROM requests GROUP BY request_id"
)
