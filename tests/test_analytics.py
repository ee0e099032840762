import datetime as dt
import json
from decimal import Decimal

import pytest

from bazaar.operators import analytics as A
from bazaar.operators import crawl as C
from bazaar.operators.crawl import CATEGORIES_TYPE, ITEM_RATING_TYPE, SHOP_VOUCHERS_TYPE

SCHEMA = (
    "topic string, itemid bigint, shopid bigint, price bigint, price_before_discount bigint, discount string, "
    f"historical_sold bigint, liked_count bigint, cmt_count bigint, item_type bigint, shop_location string, "
    f"item_rating {ITEM_RATING_TYPE}, shop_vouchers {SHOP_VOUCHERS_TYPE}, categories {CATEGORIES_TYPE}, "
    "fetched_at timestamp"
)
T = dt.datetime(2026, 11, 10)
BIG = 9_000_000_000_000_000_000 // 10  # a price large enough to overflow BIGINT when multiplied


def _item(topic, itemid, shopid=1, price=100, pbd=200, discount="50%", sold=1, likes=1, cmts=1, itype=0,
          loc="A", rating=(4.0, [2, 0, 0, 0, 1, 1]), vouchers=(), cats=((1, "Top"), (2, "Sub")), at=T):
    return (topic, itemid, shopid, price, pbd, discount, sold, likes, cmts, itype, loc,
            None if rating is None else {"rating_star": rating[0], "rating_count": rating[1]},
            [dict(promotionid=p, voucher_code=c, discount_value=v, min_spend=m) for p, c, v, m in vouchers],
            [dict(catid=c, display_name=n) for c, n in cats], at)


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        _item("1", 1, sold=10), _item("1", 2, sold=10), _item("1", 3, sold=None, price=None),
        _item("1", 4, sold=5, price=BIG), _item("1", 5, sold=5, price=BIG),
        _item("2", 1, sold=10), _item("2", 6, sold=0, pbd=0, loc="", likes=None, cmts=None, itype=None, rating=None),
        _item("2", 7, sold=3, loc=None, discount="12%", price=88, pbd=100, cats=((1, "Top"),)),
    ]
    return spark.createDataFrame(rows, SCHEMA).cache()


def one(items):
    return items.dropDuplicates(["itemid", "shopid"])


def test_best_sellers_ties_break_on_ids(items):
    got = [tuple(r) for r in A.best_sellers(items, 2).orderBy("topic", "rank").collect()]
    assert got == [("1", 1, 1, 1, 10), ("1", 2, 2, 1, 10), ("2", 1, 1, 1, 10), ("2", 2, 7, 1, 3)]


def test_revenue_is_exact_and_totals_per_category(items):
    got = {(r["topic"], r["rank"]): (r["itemid"], r["revenue"], r["category_revenue"])
           for r in A.top_revenue(items, 10).collect()}
    total1 = Decimal(BIG) * 10 + 100 * 20
    assert got[("1", 1)] == (4, Decimal(BIG) * 5, total1) and got[("1", 5)] == (3, Decimal(0), total1)


def test_discount_rate_without_list_price_is_zero(items):
    got = {r["itemid"]: r["discount_rate"] for r in A.top_discounts(items, 10).filter("topic = '2'").collect()}
    assert got == {1: 0.5, 6: 0.0, 7: 0.12}


def test_ratings_and_locations(spark, items):
    r = {x["itemid"]: (x["rating_star"], x["n_ratings"]) for x in A.product_ratings(one(items)).collect()}
    assert r[6] == (None, 0) and r[1] == (4.0, 2)
    loc = {x["shop_location"]: (x["units"], x["n_items"]) for x in A.sales_by_location(one(items)).collect()}
    assert loc[""] == (0, 1) and loc[None] == (3, 1) and sum(v[1] for v in loc.values()) == one(items).count()


def test_engagement_ranks(items):
    cat = [(r["topic"], r["engagement"], r["rank"]) for r in A.category_engagement(items).orderBy("rank").collect()]
    assert cat == [("1", 10, 1), ("2", 4, 2)]
    typ = [(r["item_type"], r["rank"]) for r in A.engagement_by_item_type(one(items)).orderBy("rank").collect()]
    assert typ[-1] == (None, 2)


def test_rollup_levels_add_up(items):
    rows = A.location_category_rollup(items).collect()
    lv = {(r["level"], r["topic"], r["shop_location"]): r["units"] for r in rows}
    assert lv[(0, None, None)] == sum(v for (l, *_), v in lv.items() if l == 1)
    assert lv[(1, "2", None)] == lv[(2, "2", "A")] + lv[(2, "2", "")] + lv[(2, "2", None)]


def test_discount_consistency_flags(spark):
    rows = [_item("1", 1, price=72, pbd=100, discount="28%"), _item("1", 2, price=70, pbd=100, discount="28%"),
            _item("1", 3, price=10, pbd=0, discount="5%"), _item("1", 4, price=995, pbd=1000, discount="x%"),
            _item("1", 5, price=985, pbd=1000, discount="3%")]
    got = {r["itemid"]: (r["stated_pct"], r["implied_pct"]) for r in A.discount_consistency(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {2: (28, 30), 3: (5, None)}


def test_shop_summary_and_subcategories(items):
    s = {r["shopid"]: r for r in A.shop_summary(items, one(items)).collect()}[1]
    assert s["n_items"] == 7 and s["n_topics"] == 2 and s["n_rated"] == 6
    sub = {r["catid"]: (r["display_name"], r["n_items"]) for r in A.sales_by_subcategory(one(items)).collect()}
    assert sub == {2: ("Sub", 6), None: (None, 1)}


def test_merge_snapshots_is_idempotent(spark):
    old = spark.createDataFrame([(1, 1, "a", 10, T), (2, 1, "b", 20, T)], "itemid bigint, shopid bigint, name string, price bigint, fetched_at timestamp")
    new = spark.createDataFrame([(2, 1, None, 25, T + dt.timedelta(1)), (3, 1, "c", 30, T)], "itemid bigint, shopid bigint, name string, price bigint, fetched_at timestamp")
    once = A.merge_snapshots(old, new, ["itemid", "shopid"], ["name", "price"])
    twice = A.merge_snapshots(once, new, ["itemid", "shopid"], ["name", "price"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r["itemid"]: (r["name"], r["price"]) for r in once.collect()} == {1: ("a", 10), 2: ("b", 25), 3: ("c", 30)}


def test_index_documents_merge_by_id(spark):
    schema = "_index string, _id string, _source string"
    old = spark.createDataFrame([("kv", "1", "a"), ("kv", "2", "b")], schema)
    new = spark.createDataFrame([("kv", "2", "c"), ("other", "1", "d")], schema)
    got = A.merge_snapshots(old, new, ["_index", "_id"], [], ("_source",)).collect()
    assert sorted(map(tuple, got)) == [("kv", "1", "a"), ("kv", "2", "c"), ("other", "1", "d")]


def _details(spark, rows):
    """Detail responses made up for the test from (itemid, shopid, fetched_at, price, historical_sold)."""
    body = lambda price, sold: json.dumps({"data": {"price": price, "historical_sold": sold}})
    return spark.createDataFrame([(i, s, at, 200, body(p, n)) for i, s, at, p, n in rows],
                                 "itemid bigint, shopid bigint, fetched_at timestamp, http_status int, body string")


def test_price_changes_and_trending(spark):
    t = [T + dt.timedelta(hours=h) for h in range(4)]
    rows = [(1, 1, t[1], 120, 5), (1, 1, t[0], 100, 1), (1, 1, t[2], None, 9),
            (1, 1, t[3], 120, 7), (1, 1, t[3], 90, 8), (2, 1, t[0], 0, None), (2, 1, t[1], 5, 4)]
    details = _details(spark, rows)
    ch = sorted((r["itemid"], r["old_price"], r["new_price"], r["change_pct"]) for r in A.price_changes(C.prices_per_fetch(details)).collect())
    assert ch == [(1, 100, 120, 20.0), (1, 120, 90, -25.0), (2, 0, 5, None)]
    listed = spark.createDataFrame([("9", 1, 1), ("9", 2, 1)], "topic string, itemid bigint, shopid bigint")
    tr = [(r["itemid"], r["growth"]) for r in A.trending(C.one_per_fetch(details, "historical_sold"), listed).orderBy("rank").collect()]
    assert tr == [(1, 7), (2, 4)]


def test_price_changes_across_days(spark):
    day = lambda d, h: dt.datetime(2026, 11, d, h)
    rows = [(1, 1, day(1, 23), 10, 0), (1, 1, day(4, 1), 12, 0), (1, 1, day(4, 2), 12, 0),
            (1, 1, day(9, 0), 15, 0), (1, 1, day(9, 5), None, 0), (1, 1, day(10, 0), 15, 0)]
    got = sorted((r["fetched_at"], r["old_price"], r["new_price"]) for r in A.price_changes(C.prices_per_fetch(_details(spark, rows))).collect())
    assert got == [(day(4, 1), 10, 12), (day(9, 0), 12, 15)]
