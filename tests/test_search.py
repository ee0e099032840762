import pytest
from pyspark.sql import functions as F

from bazaar.operators import search as SE

# Person documents made up for the test; numbers appear bare and quoted.
PEOPLE = [
    ("p1", '{"fullName":"John Doe","age":10,"dateOfBirth":1471466076564}'),
    ("p2", '{"fullName":"Mai","age":"10","dateOfBirth":"1471466076566"}'),
    ("p3", '{"fullName":"Jane Doe","age":5}'),
    ("p4", '{"fullName":"JOHN Smith","age":15}'),
    ("p5", '{"fullName":"John Doe","age":16}'),
    ("p6", '{"fullName":"Johnny Doer","age":4}'),
    ("p7", '{"fullName":"Doe"}'),
]


@pytest.fixture(scope="module")
def people(spark):
    docs = spark.createDataFrame([("people", i, s) for i, s in PEOPLE], "_index string, _id string, _source string")
    return SE.type_people(docs).cache()


def test_typing_reads_quoted_numbers(people):
    got = {r["_id"]: (r["age"], r["date_of_birth"]) for r in people.collect()}
    assert got["p1"] == (10, 1471466076564) and got["p2"] == (10, 1471466076566) and got["p7"] == (None, None)
    bd = {r["_id"]: str(r["birth_date"]) for r in people.collect()}
    assert bd["p1"] == "2016-08-17"


def test_range_compares_numbers(people):
    assert sorted(r["_id"] for r in SE.age_between(people, 5, 15).collect()) == ["p1", "p2", "p3", "p4"]


def test_match_or_and(people):
    either = {r["_id"] for r in SE.name_match(people, "John Doe").collect()}
    both = {r["_id"] for r in SE.name_match(people, "John Doe", "and").collect()}
    assert either == {"p1", "p3", "p4", "p5", "p7"}
    assert both == {"p1", "p5"} and both <= either
    assert SE.name_match(people, "!!!").count() == 0


def test_bm25_scores_with_range_clause(people):
    got = {r["_id"]: round(r["score"], 6) for r in SE.range_and_match(people, "John Doe", 5, 15).collect()}
    assert got == {"p1": 2.312551, "p3": 1.538639, "p4": 1.773912}


def test_post_filter_keeps_scores(people):
    hits = {r["_id"]: r["score"] for r in SE.scored_name_hits(people, "John Doe").collect()}
    kept = {r["_id"]: r["score"] for r in SE.post_filter(people, "John Doe", 5, 15).collect()}
    assert set(kept) == {"p1", "p3", "p4"} and all(kept[k] == hits[k] for k in kept)
    summary = SE.hit_summary(people, "John Doe").first()
    assert summary["total"] == 5 and summary["max_score"] == max(hits.values())
    assert SE.hit_summary(people, "nobody").first()["max_score"] is None


def test_case_and_unicode_form_do_not_matter(spark):
    names = [("a", "Nguyễn Văn"), ("b", "NGUYỄN"), ("c", "other")]
    docs = spark.createDataFrame(
        [("people", i, '{"fullName": "%s"}' % n) for i, n in names], "_index string, _id string, _source string")
    ppl = SE.type_people(docs)
    assert {r["_id"] for r in SE.name_match(ppl, "nguyễn").collect()} == {"a", "b"}
    assert {r["_id"] for r in SE.name_match(ppl, "NGUYỄN").collect()} == {"a", "b"}


def test_search_every_index_and_top_hits(spark):
    docs = spark.createDataFrame([
        ("kv", "1", '{"k":"2001:db8::/48","v":"x"}'), ("kv-archive", "2", '{"k":"2001:x"}'),
        ("people", "3", '{"fullName":"2001"}'), ("kv", "4", '{"k":5}'), ("kv", "5", "broken"),
        ("kv", "6", '{"k":"3fff::/32"}'),
    ], "_index string, _id string, _source string")
    got = sorted(r["_id"] for r in SE.search_field_everywhere(docs, "k", "2001:df7").collect())
    assert got == ["1", "2"]
    cands = SE.kv_candidates(docs, "kv")
    scored = SE.kv_scores(cands, "2001:db8")
    top = SE.top_hits(scored, 1).collect()
    assert [r["_id"] for r in top] == ["1"] and top[0]["rank"] == 1
    assert {tuple(r) for r in SE.kv_match_pairs(cands, "DB8").collect()} == {("2001:db8::/48", "x")}


def test_get_by_id_is_exact(spark):
    docs = spark.createDataFrame([("kv", "Ab", "{}"), ("kv", "ab", "{}"), ("people", "Ab", "{}")],
                                 "_index string, _id string, _source string")
    assert [tuple(r) for r in SE.get_by_id(docs, "kv", "Ab").collect()] == [("kv", "Ab", "{}")]
    counts = {r["_index"]: (r["n_docs"], r["n_distinct_sources"]) for r in SE.index_counts(docs).collect()}
    assert counts == {"kv": (2, 1), "people": (1, 1)}


def test_lookup_reads_little_and_answers_every_entry(spark, scratch):
    docs = spark.range(40_000).selectExpr("sha1(string(id)) as _id", "'kv' as _index", "string(id) as _source")
    docs.repartition(20).write.options(**SE.ID_LOOKUPS).parquet(scratch + "/docs")
    table = spark.read.parquet(scratch + "/docs")
    some = docs.where("_source in ('7', '8')").orderBy("_source").collect()
    ids = [some[1]["_id"], some[0]["_id"], None, "none", some[0]["_id"]]
    got = SE.look_up(table, ids).orderBy("position").collect()
    assert [(r["_id"], r["found"], r["_source"]) for r in got] == list(zip(ids, [True, True, False, False, True], ["8", "7", None, None, "7"]))
    assert SE.look_up(table, []).count() == 0
    hit = table.where(table["_id"].isin(ids[:1]))
    hit.collect()
    leaf = hit._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < leaf.metrics().apply("numOutputRows").value() <= 4_000  # of 40,000 rows, those of one file in 20, or two
