"""Sales, prices and ranks by day, and places of addresses; all rows are made up for the tests."""

import datetime as dt
import math
from bazaar.operators.addresses import locate, place_networks, with_network
from bazaar.operators.analytics import category_report

DAY = [dt.date(2026, 11, d) for d in (1, 2, 3, 4)]


def at(day, hour=0):
    return dt.datetime(2026, 11, day, hour, tzinfo=dt.timezone.utc)


def test_narrowest_network_gives_the_place(spark):
    pairs = [
        ("198.51.0.0/16", "wide"), (" 198.51.7.9/24 ", "b"), ("198.51.7.0/24", "a"), ("198.51.7.0/24", "b"), ("198.51.7.1/24", "a"),
        ("2001:DB8::/32", "six"), ("2001:db8:0:0::1/32", "six"), ("::/0", "all"), ("198.51.7.0/33", "bad"), ("10.0.0/8", "bad"), ("x", "bad"), (None, "bad"), ("", ""),
    ]
    networks = place_networks(spark.createDataFrame(pairs, "key string, val string"))
    assert networks.count() == 4
    asked = with_network(spark.createDataFrame([(k,) for k in ("198.51.7.200/32", "198.51.8.1/1", "9.9.9.9/0", "2001:db8::5/128", "3fff::/20")], "key string"))
    rows = {tuple(r) for r in locate(asked.select("address", "bits"), networks).collect()}
    six = "20010db8" + "0" * 23 + "5"
    assert rows == {("c63307c8", 24, "a"), ("c6330801", 16, "wide"), ("09090909", None, None), (six, 32, "six"), ("3fff" + "0" * 28, 0, "all")}
    assert {tuple(r)[1:] for r in locate(asked.select("address", "bits"), networks.limit(0)).collect()} == {(None, None)}


def test_category_report(spark):
    rating = "struct<rating_star:double,rating_count:array<bigint>>"
    items = spark.createDataFrame(
        [("7", 2, 1, 10, 20, 5, 1, None, (4.0, [3])), ("7", 1, 1, 10, 20, 5, None, 2, None), ("7", 3, 1, None, 9, 99, None, None, (None, [])), ("8", 4, 1, None, None, None, None, None, None)],
        f"topic string, itemid long, shopid long, price long, price_before_discount long, historical_sold long, liked_count long, cmt_count long, item_rating {rating}",
    )
    names = spark.createDataFrame([(5, 7, "second"), (1, 7, "first")], "position int, catid long, display_name string")
    rows = {tuple(r) for r in category_report(items, names).collect()}
    assert rows == {("7", "first", 3, 109, 100, 3, 1, 1, 3, 3), ("8", None, 1, 0, 0, 4, 4, 4, 0, 0)}
