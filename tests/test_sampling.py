import math

from pyspark.sql import functions as F

from sylva.operators import sampling


def _ids(spark, n, parts=3):
    return spark.range(n).withColumnRenamed("id", "key").repartition(parts)


def test_exact_holdout_sizes_are_exact(spark):
    for n, frac, want in [(150, 0.33, 50), (100, 0.07, 7), (100, 0.33, 33), (1, 0.3, 1), (0, 0.3, 0)]:
        out = sampling.exact_holdout(_ids(spark, n), "key", frac, seed=42)
        assert out.where(F.col("split") == "test").count() == want
        assert out.count() == n


def test_exact_holdout_ignores_partitioning(spark):
    a = sampling.exact_holdout(_ids(spark, 500, 1), "key", 0.33, seed=42)
    b = sampling.exact_holdout(_ids(spark, 500, 7), "key", 0.33, seed=42)
    assert sorted(a.collect()) == sorted(b.collect())


def test_stratified_holdout_is_exact_per_class(spark):
    rows = [(i, "a") for i in range(10)] + [(100 + i, "b") for i in range(7)] + [(200, "c")]
    df = spark.createDataFrame(rows, "key long, label string")
    out = sampling.exact_holdout(df, "key", 0.3, seed=1, by=["label"])
    tests = {r.label: r.n for r in out.where(F.col("split") == "test").groupBy("label").agg(
        F.count("*").alias("n")).collect()}
    assert tests == {"a": 3, "b": 3, "c": 1}


def test_split_weighted_is_reproducible_and_near_weights(spark):
    n = 20000
    a = sampling.split_weighted(_ids(spark, n, 2), "key", (0.7, 0.3), seed=42)
    b = sampling.split_weighted(_ids(spark, n, 5), "key", (0.7, 0.3), seed=42)
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where(F.col("split") == "train").count() / n
    assert abs(share - 0.7) <= 4 * math.sqrt(0.21 / n)


def test_sample_batches_draw_from_pool(spark):
    pool = spark.createDataFrame([(i * 3,) for i in range(40)], "key long")
    draws = sampling.sample_batches(pool, "key", steps=50, size=10, seed=3)
    rows = draws.collect()
    assert len(rows) == 500
    assert {(r.step, r.slot) for r in rows} == {(s, t) for s in range(1, 51) for t in range(10)}
    assert {r.key for r in rows} <= {i * 3 for i in range(40)}
    again = sampling.sample_batches(pool.repartition(4), "key", steps=50, size=10, seed=3)
    assert sorted(rows) == sorted(again.collect())


def test_kfold_covers_every_row_once(spark):
    out = sampling.kfold(_ids(spark, 1000), "key", 5, seed=42)
    counts = [r.n for r in out.groupBy("fold").agg(F.count("*").alias("n")).collect()]
    assert sum(counts) == 1000 and len(counts) == 5


def test_random_features_are_standard_normal(spark):
    n = 4000
    df = sampling.random_features(spark, n)
    stats = df.agg(F.avg("a").alias("m"), F.stddev_pop("a").alias("s"),
                   F.avg((F.col("b") < 0).cast("double")).alias("neg")).first()
    bound = 5 / math.sqrt(n)
    assert abs(stats.m) < bound and abs(stats.s - 1) < bound and abs(stats.neg - 0.5) < bound
