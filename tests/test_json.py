from pyspark.sql import functions as F

from bazaar.functions.json import integral_text_to_long, is_array, is_object, json_long, json_text, strict_json


def _one(spark, texts, col):
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(F.col("s"), strict_json(F.col("s")).alias("v"))
    return [r[1] for r in df.select("s", col).collect()]


def test_strict_json_rejects_lenient_forms(spark):
    # Broken and lenient JSON texts made up for the test.
    texts = ['{"a":1}', '  {"a": 1}  ', '{"a":1} x', '{"a":1}{"b":2}', "{'a':1}", '{"a":NaN}', '{"a":1',
             '[1]', '"s"', "null", "", None, '{"a":1,"a":2}', '{"a":1},0]', '<html>oops</html>']
    ok = _one(spark, texts, F.col("v").isNotNull())
    assert ok == [True, True, False, False, False, False, False, True, True, True, False, False, False, False, False]


def test_object_and_array_checks(spark):
    texts = ['{"a":{"b":1},"c":[1]}', '[{"a":1}]', '{"a":null}']
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(strict_json(F.col("s")).alias("v"))
    rows = df.select(is_object("v").alias("top"), is_object("v", "$.a").alias("a"), is_array("v", "$.c").alias("c")).collect()
    assert [tuple(r) for r in rows] == [(True, True, True), (False, False, False), (True, False, False)]


def test_json_long_types(spark):
    texts = ['{"x":5}', '{"x":5.0}', '{"x":"12"}', '{"x":"-12"}', '{"x":" 1"}', '{"x":true}', '{"x":null}', '{}',
             '{"x":12345678901234567890}', '{"x":-3}']
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(strict_json(F.col("s")).alias("v"))
    plain = [r[0] for r in df.select(json_long(F.col("v"), "$.x")).collect()]
    signed = [r[0] for r in df.select(json_long(F.col("v"), "$.x", signed_strings=True)).collect()]
    assert plain == [5, None, 12, None, None, None, None, None, None, -3]
    assert signed == [5, None, 12, -12, None, None, None, None, None, -3]


def test_json_text_only_strings(spark):
    df = spark.createDataFrame([('{"x":"a b"}',), ('{"x":1}',), ('{}',)], "s string")
    got = [r[0] for r in df.select(json_text(strict_json(F.col("s")), "$.x")).collect()]
    assert got == ["a b", None, None]


def test_integral_text(spark):
    df = spark.createDataFrame([("5",), ("5.0",), ("5.5",), ('"NaN"',), ("abc",), (None,)], "s string")
    assert [r[0] for r in df.select(integral_text_to_long(F.col("s"))).collect()] == [5, 5, None, None, None, None]
