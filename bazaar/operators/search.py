"""Search over document tables: typing, matching, relevance, hit summaries.

A document table has ``_index``, ``_id`` and ``_source`` (JSON text), as a
search index stores them.  Queries are column predicates and aggregates; the
scan of ``_index`` is pruned by Parquet pushdown, and relevance statistics are
gathered in the pass that finds the hits (see ``bazaar.functions.text.bm25_hits``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.json import is_object, json_long, json_text, with_parsed
from bazaar.functions.text import bm25_hits, match_tokens, query_tokens, tokens
from bazaar.operators.kv import decode_kv_documents

MS_PER_DAY = 86_400_000


def match_all():
    """The match-all predicate: true for every document."""
    return F.lit(True)


def get_by_id(docs: DataFrame, index: str, doc_id: str) -> DataFrame:
    """The document with exactly this index and id, or no row."""
    return docs.filter((F.col("_index") == index) & (F.col("_id") == doc_id)).select("_index", "_id", "_source")


#: Parquet options for document tables: a Bloom filter on the ids tells which parts of a file can't hold one.
ID_LOOKUPS = {"parquet.bloom.filter.enabled#_id": "true"}


def look_up(docs: DataFrame, ids: list[str | None]) -> DataFrame:
    """(position, _id, found, _index, _source): one row per entry of ``ids``, repeated, unknown and null ones too.

    The ids, as many as a search shows, reach the scan as a filter, so a table
    written with ``ID_LOOKUPS`` is hardly read.
    """
    spark = docs.sparkSession
    wanted = spark.createDataFrame(list(enumerate(ids)), "position int, _id string")
    hits = docs.where(F.col("_id").isin(sorted({i for i in ids if i is not None}))).select("_id", "_index", "_source", F.lit(True).alias("hit"))
    return wanted.join(hits, "_id", "left").select("position", "_id", F.coalesce("hit", F.lit(False)).alias("found"), "_index", "_source")


def index_counts(docs: DataFrame) -> DataFrame:
    """Documents and distinct source texts per index, as a match-all search reports its hit total."""
    return docs.filter(match_all()).groupBy("_index").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_distinct("_source").alias("n_distinct_sources")
    )


def _utc_date(ms: Column) -> Column:
    """The UTC date of epoch milliseconds; NULL outside the years 1 to 9999, which are all that a DATE holds."""
    days = F.floor(ms / F.lit(MS_PER_DAY))
    return F.date_from_unix_date(F.when(days.between(-719162, 2932896), days).cast("int"))


def type_people(docs: DataFrame) -> DataFrame:
    """Typed person documents: _id, full_name, age, date_of_birth, birth_date.

    Documents that are not strict JSON objects are dropped.  ``age`` and
    ``date_of_birth`` accept a JSON integer or a string holding an optionally
    signed decimal integer, so a quoted ``"10"`` is the number 10.
    """
    d = with_parsed(docs, "doc", "_source").filter(F.col("doc").isNotNull() & is_object(F.col("doc")))
    dob = json_long(F.col("doc"), "$.dateOfBirth", signed_strings=True)
    return d.select(
        "_id",
        json_text(F.col("doc"), "$.fullName").alias("full_name"),
        json_long(F.col("doc"), "$.age", signed_strings=True).alias("age"),
        dob.alias("date_of_birth"),
    ).withColumn("birth_date", _utc_date(F.col("date_of_birth")))


def age_between(people: DataFrame, lo: int, hi: int) -> DataFrame:
    """People with lo <= age <= hi, compared as numbers."""
    return people.filter(F.col("age").between(lo, hi)).select("_id", "full_name", "age")


def name_match(people: DataFrame, q: str, operator: str = "or") -> DataFrame:
    """People whose NFC, lower-cased full name shares one ('or') or all ('and') query tokens."""
    qt = query_tokens(q, normalize=True)
    t = tokens(F.col("full_name"), normalize=True)
    return people.filter(match_tokens(t, qt, operator)).select("_id", "full_name")


def scored_name_hits(people: DataFrame, q: str) -> DataFrame:
    """Name matches with their BM25 name score; statistics over all of ``people``."""
    qt = query_tokens(q, normalize=True)
    with_tokens = people.withColumn("tok", tokens(F.col("full_name"), normalize=True))
    return bm25_hits(with_tokens, {"tok": 1.0}, qt)


def range_and_match(people: DataFrame, q: str, lo: int, hi: int) -> DataFrame:
    """Both clauses required: age in range and a name match; score = 1 + name score."""
    hits = scored_name_hits(people, q).filter(F.col("age").between(lo, hi))
    return hits.select("_id", "full_name", "age", (F.col("score") + F.lit(1.0)).alias("score"))


def post_filter(people: DataFrame, q: str, lo: int, hi: int) -> DataFrame:
    """Name hits with scores, then only those with age in range; scores unchanged."""
    return scored_name_hits(people, q).filter(F.col("age").between(lo, hi)).select("_id", "full_name", "age", "score")


def hit_summary(people: DataFrame, q: str) -> DataFrame:
    """Exact hit total and best score of a name search (one row)."""
    return scored_name_hits(people, q).agg(
        F.count(F.lit(1)).alias("total"), F.max("score").alias("max_score")
    )


def search_field_everywhere(docs: DataFrame, field: str, q: str) -> DataFrame:
    """Documents of any index whose string field ``field`` shares a token with q.

    A document lacking the field, holding a non-string there, or not parsing
    as a JSON object simply does not match.
    """
    qt = query_tokens(q)
    d = with_parsed(docs.select("_index", "_id", "_source"), "doc", "_source")
    value = F.when(is_object(F.col("doc")), json_text(F.col("doc"), "$." + _json_key(field)))
    d = d.select("_index", "_id", value.alias("field_value"))
    return d.filter(match_tokens(tokens(F.col("field_value")), qt))


def _json_key(name: str) -> str:
    """A JSON path step for a field name, quoted when it is not a plain identifier."""
    if name.isidentifier():
        return name
    return "['" + name.replace("'", "\\'") + "']"


def kv_candidates(docs: DataFrame, index: str = "kv") -> DataFrame:
    """Decoded documents of one kv index (good ones only): _index, _id, key, val."""
    dec = decode_kv_documents(docs.filter(F.col("_index") == index))
    return dec.filter(F.col("reason").isNull()).select("_index", "_id", "key", "val")


def kv_match_pairs(candidates: DataFrame, q: str, operator: str = "or", normalize: bool = False) -> DataFrame:
    """Distinct (key, val) of candidates whose key tokens match q."""
    qt = query_tokens(q, normalize=normalize)
    hits = candidates.filter(match_tokens(tokens(F.col("key"), normalize=normalize), qt, operator))
    return hits.select("key", "val").distinct()


def kv_scores(candidates: DataFrame, q: str) -> DataFrame:
    """BM25 scores of the key field for every matching kv document: _index, _id, key, val, score."""
    qt = query_tokens(q, normalize=True)
    with_tokens = candidates.withColumn("tok", tokens(F.col("key"), normalize=True))
    return bm25_hits(with_tokens, {"tok": 1.0}, qt)


def top_hits(scored: DataFrame, size: int = 10, tie: tuple[str, ...] = ("_index", "_id")) -> DataFrame:
    """The ``size`` best hits by score rounded to 6 places, then ``tie`` columns; ranked 1..size."""
    order = [F.desc(F.round("score", 6)), *[F.asc(c) for c in tie]]
    top = scored.orderBy(*order).limit(size)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
