"""Offers, audits, as-of joins, places and the item index; all rows are made up for the tests."""

import datetime as dt
import itertools
import random

from bazaar.operators.asof import latest_before
from bazaar.operators.audit import unequal_buckets
from bazaar.operators.kv import networks_by_place
from bazaar.operators.offers import _rarest_words, cheaper_offers
from bazaar.plans.item_index import merge_documents
from bazaar.sources.parts import current

T = dt.datetime(2026, 11, 1)
ITEM = "topic string, itemid long, shopid long, name string, price long"


def test_offers_equal_all_pairs(spark):
    rng = random.Random(5)
    words = ["new", "red", "blue", "wool", "hat", "scarf", "cap", "é", "é"]
    rows = [("ab"[i % 2], i, i % 7, " ".join(rng.choices(words, k=rng.randint(0, 6))), rng.choice([None, 5, 5, 9, rng.randint(1, 99)])) for i in range(300)]
    rows += [("a", 1000 + i, 1, "new red hat", 3) for i in range(50)]
    split = lambda name: frozenset(name.replace("é", "é").split())
    for least in (0.5, 0.8):
        want = {}
        for x, y in itertools.permutations([r for r in rows if r[4] is not None and r[3]], 2):
            a, b = split(x[3]), split(y[3])
            if x[0] == y[0] and x[2] != y[2] and y[4] < x[4] and len(a & b) >= least * len(a | b):
                want[x[:3]] = min(want.get(x[:3], (10**9,)), (y[4], y[1], y[2], len(a & b) / len(a | b)))
        got = cheaper_offers(spark.createDataFrame(rows, ITEM), least).collect()
        assert {(r.topic, r.itemid, r.shopid): (r.offer_price, r.offer_itemid, r.offer_shopid, r.similarity) for r in got} == want and len(got) == len(want)


def test_common_words_are_not_looked_up(spark):
    names = spark.createDataFrame([(str(i), "t", ["new", f"a{i}", f"b{i}", f"c{i}"]) for i in range(9)], "id string, topic string, words array<string>")
    assert all("new" not in r["keys"] for r in _rarest_words(names, 0.5).collect())


def test_equal_buckets_are_left_out(spark):
    rows = [(i, str(i)) for i in range(200)]
    a, b = spark.createDataFrame(rows, "k int, v string"), spark.createDataFrame(rows[::-1], "k int, v string")
    assert [df.count() for df in unequal_buckets(a, b, ["k"])] == [0, 0]
    other = spark.createDataFrame([*rows[:-1], (199, None)], "k int, v string")
    left, right = unequal_buckets(a, other, ["k"], buckets=50)
    assert 1 <= left.count() == right.count() < 20 and (199, None) in {(r.k, r.v) for r in right.collect()}


def test_latest_before(spark):
    at = lambda hours: T + dt.timedelta(hours=hours)
    states = spark.createDataFrame([(1, at(h), h) for h in (2, 30, 31, 100)] + [(2, at(50), 50)], "k int, at timestamp, v int")
    moments = [(1, 1), (1, 2), (1, 5), (1, 31), (1, 80), (1, 300), (2, 49), (2, 50), (3, 1), (1, 5)]
    got = latest_before(states, spark.createDataFrame([(k, at(h)) for k, h in moments], "k int, at timestamp"), ["k"], "at").collect()
    want = {(1, 1): None, (1, 2): 2, (1, 5): 2, (1, 31): 31, (1, 80): 31, (1, 300): 100, (2, 49): None, (2, 50): 50, (3, 1): None}
    assert {(r.k, r.at): r.valid and r.valid.v for r in got} == {(k, at(h)): v for (k, h), v in want.items()} and len(got) == len(want)


def test_places_of_every_level(spark):
    rows = [("10.0.0.0/8 ", "Town, Land,Asia"), ("10.0.0.0/8", "Town, Land,Asia"), ("10.0.0.0/8", "Ville,,Asia"), ("A::/4", "Asia"), ("a::/4", "Asia"), (" ", "Asia"), ("b", ",")]
    got = {(r.place, r.level, r.n_networks) for r in networks_by_place(spark.createDataFrame(rows, "key string, val string")).collect()}
    assert got == {("Asia", 1, 2), ("Land,Asia", 2, 1), ("Town,Land,Asia", 3, 1), ("Ville,Asia", 2, 1)}


def test_a_merge_leaves_other_buckets_alone(spark, scratch):
    first = spark.createDataFrame([(i, 1, "t", f"n{i}", 5) for i in range(100)], "itemid long, shopid long, topic string, name string, price long")
    assert merge_documents(first, scratch, buckets=16).count() == 100
    before = current(spark, scratch).parts
    new = spark.createDataFrame([(3, 1, None, 7, "text"), (500, 1, "", None, None)], "itemid long, shopid long, name string, price long, description string")
    found = {r["_id"]: r for r in merge_documents(new, scratch).collect()}
    after = current(spark, scratch).parts
    assert sum(after[p] != before[p] for p in before) <= 2 and len(found) == 101
    assert tuple(found["3-1"]) == ("3-1", 3, 1, "t", "n3", 7, None, None, "text") and found["500-1"].name == ""
    assert {tuple(r) for r in merge_documents(new, scratch).collect()} == {tuple(r) for r in found.values()}
