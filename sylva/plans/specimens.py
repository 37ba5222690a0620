"""Jobs over the specimen exports: typing, checks, profiles, features and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.functions.text import normal_form, parse_decimal
from sylva.operators import cleaning, features, sampling
from sylva.operators.cleaning import FEATURES
from sylva.sources.tables import read_table


def specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")


def cast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every specimen row with its four features typed as doubles; bad text becomes null."""
    return cleaning.cast_features(specimens(spark, data_dir))


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first rule each specimen breaks, or null when training may use it."""
    return cleaning.validate_inputs(specimens(spark, data_dir))


def site_export_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection site, the shares of specimens with a bad measurement, by the first bad one, and without a label.

    Shows which sites' exports need fixing.
    """
    typed = cleaning.typed_specimens(specimens(spark, data_dir)).withColumn("bad", cleaning.first_failing_feature())
    share = lambda condition: F.count_if(condition) / F.count("*")
    return typed.groupBy("site").agg(
        F.count("*").alias("n"),
        share(F.col("bad").isNotNull()).alias("quarantined"),
        *(share(F.col("bad") == f).alias(f"bad_{f}") for f in FEATURES),
        share(F.col("label").isNull()).alias("unlabelled"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five specimens in collection order, as a training script previews its input."""
    rows = cleaning.distinct_specimens(specimens(spark, data_dir))
    return rows.orderBy("collected_at", "specimen_id").limit(5).select("specimen_id", "collected_at", "species")


def assemble_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each specimen's four features as one vector, in the declared order."""
    rows = cleaning.featured_specimens(specimens(spark, data_dir))
    return features.assemble_vector(rows, FEATURES).select("specimen_id", "features")


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The petal measurements as a named two-item vector."""
    subset = ["petal_length", "petal_width"]
    rows = cleaning.cast_features(cleaning.distinct_specimens(specimens(spark, data_dir)), subset)
    rows = rows.where(F.col("petal_length").isNotNull() & F.col("petal_width").isNotNull())
    return features.extract_features(rows, subset).select("specimen_id", "features", "item_names")


def labeled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean labelled specimens as feature array, integer class and class name."""
    rows = cleaning.clean_labelled(specimens(spark, data_dir))
    index = features.index_labels(rows)
    rows = features.apply_label_index(features.assemble_vector(rows, FEATURES), index)
    return rows.select("specimen_id", "features", F.col("label_index").alias("label"),
                       F.col("label").alias("label_name"))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label-to-index map, most frequent label first."""
    return features.index_labels(cleaning.clean_labelled(specimens(spark, data_dir)))


def index_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes for the vector slots with at most four distinct values."""
    rows = cleaning.featured_specimens(specimens(spark, data_dir))
    slots = [F.col("sepal_length"), F.col("sepal_width"), F.col("petal_length"), F.floor("petal_width")]
    return features.index_categorical(rows, slots, 4)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean specimen scaled by the features' means and population deviations."""
    rows = cleaning.featured_specimens(specimens(spark, data_dir)).select("specimen_id", *FEATURES)
    return features.standard_scale(rows, FEATURES).select("specimen_id", *FEATURES)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens per class label (unlabelled included) and each class's share."""
    rows = cleaning.featured_specimens(specimens(spark, data_dir))
    counts = rows.groupBy("label").agg(F.count("*").alias("count"))
    share = F.col("count") / F.sum("count").over(Window.partitionBy())
    return counts.select("label", "count", share.alias("share"))


def label_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels spelled more than one way (case or white space only), with the usual spelling marked."""
    rows = cleaning.distinct_specimens(specimens(spark, data_dir)).where(F.col("species").isNotNull())
    rows = rows.select(F.col("species").alias("spelling"), normal_form("species").alias("normal_form"))
    counts = rows.where(F.length("normal_form") > 0).groupBy("normal_form", "spelling").agg(F.count("*").alias("n"))
    per_form = Window.partitionBy("normal_form")
    ranked = counts.select(
        "normal_form", "spelling", "n",
        F.count("*").over(per_form).alias("_variants"),
        F.row_number().over(per_form.orderBy(F.desc("n"), F.asc("spelling"))).alias("_r"),
    )
    return ranked.where(F.col("_variants") >= 2).select(
        "normal_form", "spelling", "n", (F.col("_r") == 1).alias("is_usual"))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unparsable and valid counts per raw feature, with the valid values' range and moments."""
    rows = cleaning.distinct_specimens(specimens(spark, data_dir))
    long = rows.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("raw")) for c in FEATURES])))
    long = long.withColumn("value", parse_decimal("raw"))
    return long.groupBy("feature").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("raw").isNull()).alias("n_null"),
        F.count_if(F.col("raw").isNotNull() & F.col("value").isNull()).alias("n_invalid"),
        F.count("value").alias("n_valid"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("stddev"),
    )


# Relative rank error of the quantile sketch: 1 / accuracy.
QUANTILE_ACCURACY = 20_000


def feature_quantiles(spark: SparkSession, data_dir: str, bins: int = 32) -> DataFrame:
    """The bins - 1 cut points per feature that split clean specimens into equal-count bins."""
    rows = cleaning.featured_specimens(specimens(spark, data_dir))
    probs = [k / bins for k in range(1, bins)]
    long = rows.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in FEATURES])))
    cuts = long.groupBy("feature").agg(
        F.percentile_approx("value", probs, QUANTILE_ACCURACY).alias("cuts"))
    return cuts.select("feature", F.posexplode("cuts").alias("k", "value")).select(
        "feature", (F.col("k") + 1).cast("int").alias("k"), "value")


def random_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard-normal columns a..e, one row per distinct specimen."""
    n = cleaning.distinct_specimens(specimens(spark, data_dir)).count()
    return sampling.random_features(spark, n)


def split_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean labelled specimen to train (0.7) or test (0.3), independently by id."""
    rows = cleaning.clean_labelled(specimens(spark, data_dir)).select("specimen_id")
    return sampling.split_weighted(rows, "specimen_id", (0.7, 0.3), seed=42)


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ceil(n * 0.33) clean labelled specimens held out for test, by seeded hash."""
    rows = cleaning.clean_labelled(specimens(spark, data_dir)).select("specimen_id")
    return sampling.exact_holdout(rows, "specimen_id", 0.33, seed=42)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ceil(n_c * 0.3) specimens of each class held out for test."""
    rows = cleaning.clean_labelled(specimens(spark, data_dir)).select("specimen_id", "label")
    return sampling.exact_holdout(rows, "specimen_id", 0.3, seed=42, by=["label"]).select(
        "specimen_id", "label", "split")


def sample_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """500 mini-batches of 10 training specimens drawn with replacement."""
    pool = split_exact(spark, data_dir).where(F.col("split") == "train")
    return sampling.sample_batches(pool, "specimen_id", steps=500, size=10, seed=7)


# SQL statements of what some of these jobs return, over views named after the tables.
_TRIM = "regexp_replace({c}, '^[ \\t]+|[ \\t]+$', '', 'g')"
_DECIMAL = ("CASE WHEN regexp_full_match(" + _TRIM + ", '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            "THEN CAST(" + _TRIM + " AS DOUBLE) END")

CAST_FEATURES_SQL = (
    "SELECT specimen_id, site, collected_at, "
    + ", ".join(_DECIMAL.format(c=c) + f" AS {c}" for c in FEATURES)
    + ", species, notes FROM specimens"
)

ASSEMBLE_VECTOR_SQL = (
    "SELECT specimen_id, [sepal_length, sepal_width, petal_length, petal_width] AS features FROM ("
    "SELECT DISTINCT specimen_id, " + ", ".join(_DECIMAL.format(c=c) + f" AS {c}" for c in FEATURES)
    + " FROM specimens) WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL "
    "AND petal_length IS NOT NULL AND petal_width IS NOT NULL"
)

FEATURE_PROFILE_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM specimens), "
    "long AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {c} AS raw, " + _DECIMAL.format(c=c) + " AS v FROM d" for c in FEATURES)
    + ") SELECT feature, count(*) AS n_rows, count(*) FILTER (WHERE raw IS NULL) AS n_null, "
    "count(*) FILTER (WHERE raw IS NOT NULL AND v IS NULL) AS n_invalid, count(v) AS n_valid, "
    "min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_pop(v) AS stddev FROM long GROUP BY feature"
)
