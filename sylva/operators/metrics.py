"""Evaluation: accuracy, confusion matrix and per-class report.

Each starts with one aggregation of the scored rows into a confusion
matrix (true label by predicted label); everything after works on that
small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "predicted_label") -> DataFrame:
    """``(true_label, predicted_label, n)`` for each pair that occurs."""
    return df.groupBy(F.col(label).alias("true_label"), F.col(prediction).alias("predicted_label")).agg(
        F.count("*").alias("n"))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "predicted_label") -> DataFrame:
    """One row: ``n``, ``correct``, ``accuracy`` and ``error = 1 - accuracy``."""
    hit = F.coalesce((F.col(label) == F.col(prediction)), F.lit(False)).cast("long")
    agg = df.agg(F.count("*").alias("n"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct"))
    acc = F.try_divide(F.col("correct").cast("double"), F.col("n"))
    return agg.select("n", "correct", acc.alias("accuracy"), (F.lit(1.0) - acc).alias("error"))


def _ratio(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "predicted_label") -> DataFrame:
    """Precision, recall, F1 and support per class, then micro, macro and support-weighted averages.

    Classes are the union of true and predicted labels; a zero denominator gives 0.
    """
    cm = confusion_matrix(df, label, prediction).cache()
    truth = cm.groupBy(F.col("true_label").alias("class")).agg(F.sum("n").alias("support"))
    predicted = cm.groupBy(F.col("predicted_label").alias("class")).agg(F.sum("n").alias("predicted"))
    correct = cm.where(F.col("true_label") == F.col("predicted_label")).select(
        F.col("true_label").alias("class"), F.col("n").alias("correct"))
    per = (truth.join(predicted, "class", "full").join(correct, "class", "left")
           .na.fill(0, ["support", "predicted", "correct"]))
    per = per.withColumns({"precision": _ratio("correct", "predicted"), "recall": _ratio("correct", "support")})
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    per = per.withColumn("f1", f1).cache()
    totals = per.agg(F.sum("support").alias("n"), F.sum("correct").alias("c"), F.count("*").alias("k"),
                     F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                     F.sum(F.col("precision") * F.col("support")).alias("wp"),
                     F.sum(F.col("recall") * F.col("support")).alias("wr"),
                     F.sum(F.col("f1") * F.col("support")).alias("wf"))
    micro = F.when(F.col("n") > 0, F.col("c") / F.col("n")).otherwise(0.0)
    def avg_row(name, p, r, f):
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        F.col("n").cast("long").alias("support"))

    avgs = totals.select(F.inline(F.array(
        avg_row("micro avg", micro, micro, micro),
        avg_row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        avg_row("weighted avg", _ratio("wp", "n"), _ratio("wr", "n"), _ratio("wf", "n")),
    )))
    rows = per.select("class", "precision", "recall", "f1", F.col("support").cast("long").alias("support"))
    return rows.unionByName(avgs.select("class", "precision", "recall", "f1",
                                        F.col("support").cast("long").alias("support")))
