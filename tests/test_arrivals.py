"""Tables in several files, rows in any order of arrival, and text that only looks valid."""

from datetime import datetime

from pyspark.sql import functions as F

from sylva.functions.text import parse_decimal
from sylva.operators.payloads import parse_body
from sylva.operators.serving import merge_reply_facts
from sylva.plans import requests


def test_facts_do_not_depend_on_the_order_of_arrival(spark, scratch):
    at = datetime(2026, 3, 2)
    requests = spark.createDataFrame([(1, "a", at), (2, "b", at), (3, "a", at)], "request_id long, app_name string, received_at timestamp")
    # Made-up replies; the second attempt of request 2 decides.
    replies = spark.createDataFrame(
        [(1, 1, "m", 1, at, 5, "ok", "x"), (2, 1, "m", 1, at, None, "timeout", None), (2, 2, "m", 1, at, 7, "ok", "y"), (9, 1, "m", 1, at, 5, "ok", "z")],
        "request_id long, attempt int, model_name string, model_version int, replied_at timestamp, latency_us long, status string, output string")
    order = lambda df: sorted(map(repr, df.collect()))
    whole = order(merge_reply_facts(spark, f"{scratch}/whole", requests, replies))
    merge_reply_facts(spark, f"{scratch}/parts", requests.where("request_id = 1"), replies.where("attempt = 2"))
    merge_reply_facts(spark, f"{scratch}/parts", requests.where("request_id > 1"), replies.where("request_id = 9"))
    assert order(merge_reply_facts(spark, f"{scratch}/parts", requests.limit(0), replies.where("attempt = 1"))) == whole
    assert len(whole) == 3


def test_text_after_a_body_or_a_number_is_an_error(spark):
    bodies = [('{"input":[1,2]}', True), ('{"input":[1,2]}}', False), ("[[1,2]] [[3,4]]", False), ("json=[[1]]", True), ("", False), (None, False), ('1,"closed_after_body":true', False)]
    rows = spark.createDataFrame(bodies, "body string, good boolean").select("good", parse_body(F.col("body")).isNotNull().alias("parsed")).collect()
    assert all(r.good == r.parsed for r in rows)
    numbers = spark.createDataFrame([("5.1\n",), (" 5.1\t",), ("5.1 \n",)], "x string").select(parse_decimal("x").alias("x")).collect()
    assert [r.x for r in numbers] == [None, 5.1, None]
