import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bazaar.operators import kv as KV


def test_split_lines_follows_tab_rules(spark):
    lines = [
        "2001:db8:10::/48\tLyon,France,Europe", "2001:db8:10::/48\tLyon,France,Europe",
        "2001:db8:20::/47\tFrance,Europe", "a\tb\tc", "a\t\tc", "\tb", "a\t", "a", "", "k\tv\r", "k\tv\t\t\r",
        " K \t V ",
    ]
    df = KV.split_lines(spark.createDataFrame([(x,) for x in lines], "value string"))
    rows = [tuple(r) for r in df.select("key", "val", "reason").collect()]
    assert rows == [
        ("2001:db8:10::/48", "Lyon,France,Europe", None), ("2001:db8:10::/48", "Lyon,France,Europe", None),
        ("2001:db8:20::/47", "France,Europe", None), ("a", "b", None), ("a", "", None), ("", "b", None),
        (None, None, "no_tab"), (None, None, "no_tab"), (None, None, "no_tab"), ("k", "v", None), ("k", "v", None),
        (" K ", " V ", None),
    ]
    good, bad = KV.good_lines(df).count(), KV.rejected_lines(df).count()
    assert good + bad == len(lines)


# Documents made up for the test, several deliberately broken.
DOCS = [
    ("d1", '{"k":"a","v":"b"}', ("a", "b", None)),
    ("d2", '{"k":"a","v":"b","x":1}', ("a", "b", None)),
    ("d3", '{"k":"a"}', ("a", "", None)),
    ("d4", "{}", ("", "", None)),
    ("d5", '{"k":null,"v":"b"}', (None, None, "bad_k")),
    ("d6", '{"k":1,"v":"b"}', (None, None, "bad_k")),
    ("d7", "[1]", (None, None, "not_object")),
    ("d8", "{bad", (None, None, "invalid_json")),
    ("d9", '{"k":"a","v":2}', (None, None, "bad_v")),
    ("d10", '{"v": "Cho\\u031b\\u0301", "k": " x "}', (" x ", "Chớ", None)),
    ("d11", '{"k":"a"} trailing', (None, None, "invalid_json")),
]


def test_decode_kv_documents_reasons(spark):
    df = spark.createDataFrame([("kv", i, s) for i, s, _ in DOCS], "_index string, _id string, _source string")
    got = {r["_id"]: (r["key"], r["val"], r["reason"]) for r in KV.decode_kv_documents(df).collect()}
    assert got == {i: want for i, _, want in DOCS}


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(text, text), min_size=1, max_size=8))
def test_encoded_documents_decode_to_the_same_pairs(spark, pairs):
    kv = spark.createDataFrame(pairs, "key string, val string")
    docs = kv.select(F.lit("kv").alias("_index"), F.lit("x").alias("_id"),
                     KV.encode_kv_source(F.col("key"), F.col("val")).alias("_source"))
    back = [(r["key"], r["val"]) for r in KV.decode_kv_documents(docs).collect()]
    assert sorted(back) == sorted(pairs)
    for r in docs.collect():
        assert list(json.loads(r["_source"]).keys()) == ["k", "v"]


def test_documents_have_stable_distinct_ids(spark):
    rows = [("a", "b")] * 5 + [("a", "c"), (None, "z")]
    kv = spark.createDataFrame(rows, "key string, val string")
    one = KV.kv_documents(kv, "kv", "load-1", salts=3).collect()
    two = KV.kv_documents(kv.repartition(4), "kv", "load-1", salts=3).collect()
    assert len(one) == 7 and len({r["_id"] for r in one}) == 7
    assert sorted(r["_id"] for r in one) == sorted(r["_id"] for r in two)
    assert sorted(r["_source"] for r in one).count('{"k":"a","v":"b"}') == 5
    assert '{"k":null,"v":"z"}' in {r["_source"] for r in one}
    other = KV.kv_documents(kv, "kv", "load-2", salts=3).collect()
    assert not ({r["_id"] for r in one} & {r["_id"] for r in other})


def _records(spark, rows):
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")


def test_landed_pairs_conflicts_and_preview(spark):
    import datetime as dt

    t = dt.datetime(2026, 11, 1)
    recs = [
        (b"k1", b"v1", "kv-lines", 0, 1, t, 0), (b"k1", b"v1", "kv-lines", 0, 1, t, 0),  # captured twice
        (b"k1", b"v1", "kv-lines", 0, 2, t, 0),  # producer retry: a second record
        (b"k1", b"v2", "kv-lines", 1, 1, t, 0), (b"k1", None, "kv-lines", 1, 2, t, 0),
        (b"K1", b"v1", "kv-lines", 1, 3, t, 0), (None, b"v9", "kv-lines", 2, 1, t, 0),
        (b"\xff", b"x", "kv-lines", 2, 2, t, 0), (b"k1", b"v1", "catalog-items", 0, 1, t, 0),
    ]
    landed = KV.landed_kv(_records(spark, recs))
    assert landed.count() == 7
    pairs = {tuple(r) for r in KV.distinct_pairs(landed).collect()}
    assert pairs == {("k1", "v1"), ("k1", "v2"), ("k1", None), ("K1", "v1"), (None, "v9"), ("�", "x")}
    conflicts = [tuple(r) for r in KV.key_conflicts(landed).collect()]
    assert conflicts == [("k1", 3, 4)]
    prev = [tuple(r) for r in KV.preview(landed, 3).collect()]
    assert prev == [(1, None, "v9", 2, 1), (2, "K1", "v1", 1, 3), (3, "k1", None, 1, 2)]


def test_copies_are_numbered_in_bounded_chunks(spark):
    counts = spark.createDataFrame([("a", 0, 25), ("a", 1, 1), ("a", 2, 10), ("b", 1, 20)], "k string, salt bigint, n bigint")
    for chunk in (1, 7, 10, 1000):
        got = sorted(map(tuple, KV.numbered_copies(counts, ["k"], chunk=chunk).collect()))
        assert got == [("a", i) for i in range(1, 37)] + [("b", i) for i in range(1, 21)]
    million = KV.numbered_copies(spark.createDataFrame([("a", 0, 1_000_000)], "k string, salt bigint, n bigint"), ["k"])
    assert million.distinct().count() == 1_000_000


def test_values_are_numbered_on_across_hours(spark):
    import datetime as dt

    t = dt.datetime(2026, 11, 1)
    at = lambda h, m=0: t + dt.timedelta(hours=h, minutes=m)
    rows = [("a", "z", at(0)), ("a", "y", at(0)), ("a", None, at(0)), ("a", "x", at(0, 30)), ("a", "w", at(5)), ("a", "z", at(9)),
            ("a", "v", at(30)), ("a", "u", None), ("b", "1", at(5)), (None, "1", at(5))]
    kv = spark.createDataFrame(rows, "key string, val string, timestamp timestamp")
    got = sorted((r["key"], r["seq"], r["val"], r["n_records"]) for r in KV.value_history(kv).collect())
    assert got == [("a", 1, "u", 1), ("a", 2, None, 1), ("a", 3, "y", 1), ("a", 4, "z", 2), ("a", 5, "x", 1), ("a", 6, "w", 1),
                   ("a", 7, "v", 1), ("b", 1, "1", 1)]
