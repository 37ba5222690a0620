import pyarrow as pa
from pyspark.sql import functions as F

from sylva.operators import payloads

FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def _decode(spark, bodies):
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    out = payloads.explode_rows(payloads.decode_positional(df), ["request_id", "shape"])
    return {(r.request_id, r.row_idx): (r.features, r.error, r.shape) for r in out.collect()}


def test_positional_shapes_and_errors(spark):
    # Request bodies made up for the test, including deliberately broken ones.
    bodies = ['{"input":[6.4,2.9,4.7,1.3]}', '{"data":{"ndarray":[[1,2],[3,4,5]]}}', "[[1e1,2.5]]",
              'json={"input":[1,2]}', "{bad", '{"input":[1,"x"]}', '{"input":[1,null]}', "[]",
              '{"input":[]}', "[1,2]", None, "", '{"other":1}', "json=", '{"data":{"ndarray":[[1],"a"]}}',
              '{"input":[1.7000000476837158]}']
    got = _decode(spark, bodies)
    assert got[(0, 0)][0] == [6.4, 2.9, 4.7, 1.3]
    assert got[(1, 0)][0] == [1.0, 2.0] and got[(1, 1)][0] == [3.0, 4.0, 5.0]
    assert got[(2, 0)][0] == [10.0, 2.5]
    assert got[(3, 0)][0] == [1.0, 2.0]
    assert got[(4, None)][1] == "bad_json"
    assert got[(5, None)][1] == "bad_element"
    assert got[(6, None)][1] == "bad_element"
    assert got[(7, None)][1] == "empty"
    assert got[(8, 0)][0] == [] and got[(8, 0)][1] is None
    assert got[(9, None)][1] == "bad_element"
    assert got[(10, None)][1] == "bad_json" and got[(11, None)][1] == "bad_json"
    assert got[(12, None)][1] == "bad_shape"
    assert got[(13, None)][1] == "bad_json"
    assert got[(14, None)][1] == "bad_element"
    assert got[(15, 0)][0] == [1.7000000476837158]


def _frame(fields, rows):
    f = ",".join('{"name":"%s","type":{"type":"basic","base":"double"}}' % n for n in fields)
    return '{"schema":{"fields":[%s]},"rows":%s}' % (f, rows)


def test_frames_match_fields_by_name(spark):
    bodies = [_frame(FEATURES, "[[1,2,3,4]]"), _frame(list(reversed(FEATURES)), "[[4,3,2,1]]"),
              _frame(FEATURES[:3], "[[1,2,3]]"), _frame(FEATURES + ["x"], "[[1,2,3,4,5]]"),
              _frame(FEATURES, "[[1,2,3]]"), _frame(FEATURES, '[[1,2,3,"a"]]'), _frame(FEATURES, "[]"),
              _frame(FEATURES[:3] + ["sepal_length"], "[[1,2,3,4]]")]
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    out = payloads.explode_rows(payloads.decode_frame(df, FEATURES), ["request_id"])
    got = {r.request_id: (r.features, r.error) for r in out.collect()}
    assert got[0] == ([1.0, 2.0, 3.0, 4.0], None)
    assert got[1] == ([1.0, 2.0, 3.0, 4.0], None)
    assert [got[i][1] for i in range(2, 8)] == ["bad_field", "bad_field", "bad_width", "bad_element", "empty",
                                                 "bad_field"]


def test_encode_keeps_row_order(spark):
    df = spark.createDataFrame([(1, 2, "c"), (1, 0, "a"), (1, 1, "b"), (2, 0, "z")],
                               "request_id long, row_idx int, v string")
    packed = {r.request_id: r.answers for r in payloads.encode_rows(df, "request_id", "row_idx", "v").collect()}
    assert packed == {1: ["a", "b", "c"], 2: ["z"]}
    text = spark.createDataFrame([(["Iris Lumen", "Iris Tarda"],)], "a array<string>").select(
        payloads.encode_answers(F.col("a")).alias("t")).first().t
    assert text == '["Iris Lumen","Iris Tarda"]'


def test_each_body_is_parsed_once(spark):
    df = spark.createDataFrame([(1, '{"input":[1,2]}'), (2, _frame(FEATURES, "[[1,2,3,4]]"))], "request_id long, body string")
    for decoded in (payloads.decode_positional(df), payloads.decode_bodies(df, FEATURES)):
        kept = decoded.where((F.col("shape") != "frame") & F.col("error").isNull() & (F.size("matrix") == 1))
        plan = kept._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1
        assert [r.matrix for r in kept.collect()] == [[[1.0, 2.0]]]


def test_plain_numbers_are_read_without_parsing(spark):
    # Request bodies made up for the test, including deliberately broken ones.
    plain = {'{"input":[1,-2.50]}': [[1.0, -2.5]], 'json= { "input" : [ 0.1 , 7 ] } ': [[0.1, 7.0]], "[[1,2],\n[3]]": [[1.0, 2.0], [3.0]],
             'json={"data":{"ndarray":[[1],[0.00026827760194525485]]}}': [[1.0], [0.00026827760194525485]]}
    other = {'{"input":[1e3]}': ([[1000.0]], None), '{"input":[]}': ([[]], None), "[[1],[]]": ([[1.0], []], None), '{"input":[01]}': (None, "bad_json"),
             "[[1]]]": (None, "bad_json"), '{"input":[1]}}': (None, "bad_json"), "[1,2]": (None, "bad_element"), '{"input":[1,null]}': (None, "bad_element"), None: (None, "bad_json")}
    bodies = [*plain, *other]
    assert payloads.plain_matrices(pa.array(bodies)).to_pylist() == [*plain.values(), *[None] * len(other)]
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    got = {r.request_id: (r.matrix, r.error) for r in payloads.decode_positional(df).collect()}
    assert [got[i] for i in range(len(bodies))] == [*((m, None) for m in plain.values()), *other.values()]
    zero = payloads.plain_matrices(pa.array(["[[-0.0]]"])).to_pylist()[0][0][0]
    assert str(zero) == "0.0"


def test_bodies_of_all_shapes_together(spark):
    # Request bodies made up for the test, including deliberately broken ones.
    bodies = ["[[1,2],[3]]", _frame(list(reversed(FEATURES)), "[[4,3,2,1]]"), _frame(FEATURES, '[[1,2,3],[1,2,3,"a"]]'),
              _frame(FEATURES, '[[1,2,3,null]]'), "[1] 2", None, '{"data":{"ndarray":[]}}', '{"input":5}', '{"input":["1.5"]}', "[[12345678901234567890123,0.5]]"]
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    got = {r.request_id: (r.shape, r.matrix, r.error) for r in payloads.decode_bodies(df, FEATURES).collect()}
    assert [got[i] for i in range(len(bodies))] == [
        ("bare", [[1.0, 2.0], [3.0]], None), ("frame", [[1.0, 2.0, 3.0, 4.0]], None), ("frame", None, "bad_width"),
        ("frame", None, "bad_element"), (None, None, "bad_json"), (None, None, "bad_json"), ("matrix", None, "empty"),
        ("vector", None, "bad_shape"), ("vector", None, "bad_element"), ("bare", [[12345678901234567890123.0, 0.5]], None)]
