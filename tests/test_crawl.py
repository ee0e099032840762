import datetime as dt
import json

from pyspark.sql import functions as F

from bazaar.operators import crawl as C

T0 = dt.datetime(2026, 11, 2, 10, 0, 0)
T1 = dt.datetime(2026, 11, 3, 10, 0, 0)


def _page(items):
    return json.dumps({"items": items, "nomore": False})


def _basic(i, s):
    return {"item_basic": {"itemid": i, "shopid": s}, "adsid": None}


def test_pages_are_used_or_rejected_whole(spark):
    # Search pages made up for the test, including broken and error responses.
    rows = [
        (1, 0, T0, 200, _page([_basic(10, 1), _basic(11, 1)])),
        (1, 60, T0, 200, _page([])),
        (1, 120, T0, 200, '{"items":null}'),
        (1, 180, T0, 429, "<html>Too many</html>"),
        (1, 240, T0, None, None),
        (1, 300, T0, 200, _page([_basic(12, 1), {"adsid": 1}])),
        (1, 360, T0, 200, _page([_basic(13, 1), {"item_basic": {"itemid": 5.0, "shopid": 1}}])),
        (2, 0, T1, 200, _page([_basic(10, 1)])),
        (2, 0, T1, 200, _page([_basic(10, 1)])),
    ]
    pages = C.classify_search_pages(spark.createDataFrame(
        rows, "match_id bigint, newest bigint, fetched_at timestamp, http_status int, body string"))
    reasons = [r["reason"] for r in pages.orderBy("match_id", "newest").collect()]
    assert reasons == [None, None, "no_items", "invalid_json", "no_response", "bad_element", "bad_element", None, None]
    keys = [tuple(r) for r in C.item_keys(pages).orderBy("match_id", "newest", "position").collect()]
    assert [(k[0], k[3], k[4]) for k in keys] == [(1, 0, 10), (1, 1, 11), (2, 0, 10), (2, 0, 10)]
    assert {tuple(r) for r in C.listed_topics(C.item_keys(pages)).collect()} == {("1", 10, 1), ("1", 11, 1), ("2", 10, 1)}


def _detail(data, error=None):
    return json.dumps({"error": error, "error_msg": None, "data": data})


def test_latest_usable_detail_wins_and_fields_are_typed(spark):
    # Item details made up for the test.
    d_old = {"itemid": 10, "shopid": 1, "name": "Old name", "price": 100, "historical_sold": 5,
             "item_rating": {"rating_star": 4.5, "rating_count": [2, 0, 0, 0, 1, 1], "x": 1},
             "shop_vouchers": [{"promotionid": 7, "voucher_code": "V", "discount_value": 3, "min_spend": 9, "z": 0}],
             "categories": [{"catid": 1, "display_name": "Top", "no_sub": False}]}
    d_new = dict(d_old, name=' Quote "x", comma\nline ', price="120", liked_count=None, historical_sold=5.0)
    rows = [
        (10, 1, T0, 200, _detail(d_old)),
        (10, 1, T1, 200, _detail(d_new)),
        (10, 1, dt.datetime(2026, 11, 4), 200, _detail(None, 90309999)),
        (10, 1, dt.datetime(2026, 11, 5), 403, "<html>denied</html>"),
        (11, 1, T0, None, None),
        (12, 1, T0, 200, '{"error": null, "data": {"itemid": 12, "shopid": 1, "name": "trunc'),
    ]
    det = spark.createDataFrame(rows, "itemid bigint, shopid bigint, fetched_at timestamp, http_status int, body string")
    reasons = [r["reason"] for r in C.classify_details(det).collect()]
    assert reasons == [None, None, "no_data", "invalid_json", "no_response", "invalid_json"]
    latest = C.latest_usable_details(det).collect()
    assert len(latest) == 1
    r = latest[0]
    assert r["name"] == ' Quote "x", comma\nline ' and r["price"] == 120 and r["historical_sold"] is None
    assert r["liked_count"] is None and r["fetched_at"] == T1
    assert r["item_rating"]["rating_count"] == [2, 0, 0, 0, 1, 1]
    assert r["shop_vouchers"][0]["promotionid"] == 7 and r["categories"][0]["display_name"] == "Top"


def test_ties_on_time_go_to_the_greatest_body(spark):
    a, b = _detail({"itemid": 1, "shopid": 1, "price": 1}), _detail({"itemid": 1, "shopid": 1, "price": 2})
    det = spark.createDataFrame([(1, 1, T0, 200, a), (1, 1, T0, 200, b)],
                                "itemid bigint, shopid bigint, fetched_at timestamp, http_status int, body string")
    assert C.latest_usable_details(det).first()["price"] == (1 if a > b else 2)


def test_items_need_a_listing_and_a_detail(spark):
    keys = spark.createDataFrame([(5, 0, T0, 0, 1, 1), (6, 0, T0, 0, 1, 1), (5, 0, T0, 1, 2, 1)],
                                 "match_id bigint, newest bigint, fetched_at timestamp, position int, itemid bigint, shopid bigint")
    det = spark.createDataFrame([(1, 1, T0, 200, _detail({"price": 3})), (3, 1, T0, 200, _detail({"price": 4}))],
                                "itemid bigint, shopid bigint, fetched_at timestamp, http_status int, body string")
    latest = C.latest_usable_details(det)
    items = C.items_from(keys, latest)
    assert sorted((r["topic"], r["itemid"]) for r in items.collect()) == [("5", 1), ("6", 1)]
    assert items.columns == C.ITEM_COLUMNS
    assert C.items_by_key(keys, latest).count() == 1


def test_contested_fetches_are_settled_by_the_whole_body(spark):
    # Details made up for the test: different bodies at one time, repeats, an unusable rival and null keys.
    a, b = _detail({"price": 1, "historical_sold": 7}), _detail({"price": 2, "historical_sold": 8})
    unpriced = _detail({"name": "zz", "historical_sold": 9})
    rows = [(1, 1, T0, 200, a), (1, 1, T0, 200, b), (1, 1, T0, 200, b), (1, 1, T0, 200, unpriced), (1, 1, T0, 200, "~"),
            (2, 1, T0, 200, a), (2, 1, T0, 200, b), (2, 1, T1, 200, a), (2, 1, T1, 200, a),
            (None, 1, T0, 200, a), (None, 1, T0, 200, b)]
    det = spark.createDataFrame(rows, "itemid bigint, shopid bigint, fetched_at timestamp, http_status int, body string")
    latest = {r["itemid"]: r["historical_sold"] for r in C.latest_usable_details(det).collect()}
    top = max((a, 7), (b, 8), (unpriced, 9))[1]
    pair = max((a, 7), (b, 8))[1]
    assert latest == {1: top, 2: 7, None: pair}
    prices = {(r["itemid"], r["fetched_at"]): r["price"] for r in C.prices_per_fetch(det).collect()}
    best = max((a, 1), (b, 2))[1]
    assert prices == {(1, T0): best, (2, T0): best, (2, T1): 1, (None, T0): best}
