from pyspark.sql import functions as F

from sylva.functions.text import label_text, normal_form, parse_decimal


def test_parse_decimal_accepts_only_plain_numbers(spark):
    cases = [(" 5.1\t", 5.1), ("1e1", 10.0), ("-1", -1.0), ("9999", 9999.0), ("+2.50", 2.5), ("0", 0.0),
             ("NaN", None), ("n/a", None), ("?", None), ("-", None), ("null", None), ("", None),
             ("5,1", None), ("5.1cm", None), ("1.5d", None), (" 5.1", None), ("Infinity", None),
             (None, None), ("x", None), (" 1.5 ", 1.5)]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_decimal("t").alias("v")).collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want, cases[i]


def test_label_trims_unicode_space_and_keeps_case(spark):
    rows = [(" Iris Lumen ",), ("IRIS  LUMEN",), ("   ",), (None,), ("\tIris Ferox ",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.l for r in df.select(label_text("s").alias("l")).collect()]
    assert got == ["Iris Lumen", "IRIS  LUMEN", None, None, "Iris Ferox"]


def test_normal_form_collapses_case_and_space(spark):
    df = spark.createDataFrame([("Iris  Lumen ",), ("IRIS LUMEN",)], "s string")
    got = {r.n for r in df.select(normal_form("s").alias("n")).collect()}
    assert got == {"iris lumen"}
