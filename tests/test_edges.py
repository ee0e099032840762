"""Extreme values, interrupted jobs and uneven batches; all rows are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from bazaar.functions.json import integral_text_to_long
from bazaar.operators import analytics, search

T = dt.datetime(2026, 11, 1)


def test_extreme_people(spark):
    sources = [{"fullName": "A", "dateOfBirth": 9223372036854775807}, {"age": "12\n", "dateOfBirth": "-1"}, {"age": "+12"}]
    df = spark.createDataFrame([(str(i), json.dumps(s)) for i, s in enumerate(sources)], "_id string, _source string")
    got = [tuple(r)[2:] for r in search.type_people(df).orderBy("_id").collect()]
    assert got == [(None, 9223372036854775807, None), (None, -1, dt.date(1969, 12, 31)), (12, None, None)]


def test_rounding_of_discounts(spark):
    rows = [(1, 1, "10%", 10**12, 885_000_000_115), (2, 1, "9%", 10_000_000_000, 8_850_000_000), (3, 1, "1%", 200, 223), (4, 1, "50%\n", 100, 100)]
    df = spark.createDataFrame(rows, "itemid long, shopid long, discount string, price_before_discount long, price long")
    got = {r.itemid: r.implied_pct for r in analytics.discount_consistency(df).collect()}
    assert got == {2: 12, 3: -12}  # the first is 11.4999999885 %, so 11, and agrees with its text


def test_whole_numbers_in_text(spark):
    texts = ["5", "5.0", "-3.", "1.0000001", "5\n", "1e3", "1.0E-7", "1.5e0", "NaN", None, "9223372036854775807"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(integral_text_to_long(F.col("t"))).collect()]
    assert got == [5, 5, -3, None, None, 1000, None, None, None, None, 9223372036854775807]
