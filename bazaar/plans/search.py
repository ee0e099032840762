"""Search jobs over the document table: decoding, matching, scoring and summaries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import search as SE
from bazaar.operators.kv import decode_kv_documents as _decode
from bazaar.plans.workspace import run_dir
from bazaar.sources.tables import read_table

DEFAULT_KV_QUERY = "2001:df7:c600::/48"
DEFAULT_NAME_QUERY = "John Doe"
AGE_LO, AGE_HI = 5, 15

# Check SQL (DuckDB) over the landed tables registered as views under their names.
INDEX_DOCUMENT_COUNTS_SQL = """
    SELECT _index, count(*) AS n_docs, count(DISTINCT _source) AS n_distinct_sources
    FROM index_docs GROUP BY _index
"""
_WORD = r"[\p{L}\p{M}\p{N}]+"
TYPE_PERSON_DOCUMENTS_SQL = """
    WITH d AS (
        SELECT _id, _source AS s FROM index_docs
        WHERE _index = 'people' AND json_valid(_source) AND json_type(_source) = 'OBJECT'),
    t AS (
        SELECT _id,
            CASE WHEN json_type(s, '$.fullName') = 'VARCHAR' THEN json_extract_string(s, '$.fullName') END AS full_name,
            CASE WHEN json_type(s, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(s, '$.age') AS BIGINT)
                 WHEN json_type(s, '$.age') = 'VARCHAR' AND regexp_full_match(json_extract_string(s, '$.age'), '[+-]?[0-9]+')
                 THEN TRY_CAST(json_extract_string(s, '$.age') AS BIGINT) END AS age,
            CASE WHEN json_type(s, '$.dateOfBirth') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(s, '$.dateOfBirth') AS BIGINT)
                 WHEN json_type(s, '$.dateOfBirth') = 'VARCHAR' AND regexp_full_match(json_extract_string(s, '$.dateOfBirth'), '[+-]?[0-9]+')
                 THEN TRY_CAST(json_extract_string(s, '$.dateOfBirth') AS BIGINT) END AS date_of_birth
        FROM d)
    SELECT _id, full_name, age, date_of_birth,
           CAST(DATE '1970-01-01' + CAST(floor(date_of_birth / 86400000) AS INTEGER) AS DATE) AS birth_date
    FROM t
"""
PERSON_AGE_RANGE_SQL = f"SELECT _id, full_name, age FROM ({TYPE_PERSON_DOCUMENTS_SQL}) WHERE age BETWEEN 5 AND 15"
KV_MATCH_DISTINCT_SQL = f"""
    WITH d AS (
        SELECT _source AS s FROM index_docs
        WHERE _index = 'kv' AND json_valid(_source) AND json_type(_source) = 'OBJECT'
          AND coalesce(json_type(_source, '$.k'), 'VARCHAR') = 'VARCHAR'
          AND coalesce(json_type(_source, '$.v'), 'VARCHAR') = 'VARCHAR'),
    kv AS (SELECT coalesce(json_extract_string(s, '$.k'), '') AS key,
                  coalesce(json_extract_string(s, '$.v'), '') AS val FROM d)
    SELECT DISTINCT key, val FROM kv
    WHERE list_has_any(regexp_extract_all(lower(key), '{_WORD}'), ['2001', 'df7', 'c600', '48'])
"""
SEARCH_ALL_INDICES_SQL = f"""
    WITH d AS (
        SELECT _index, _id, json_extract_string(_source, '$.k') AS field_value FROM index_docs
        WHERE json_valid(_source) AND json_type(_source) = 'OBJECT' AND json_type(_source, '$.k') = 'VARCHAR')
    SELECT _index, _id, field_value FROM d
    WHERE list_has_any(regexp_extract_all(lower(field_value), '{_WORD}'), ['2001', 'df7', 'c600', '48'])
"""
DECODE_KV_DOCUMENTS_SQL = """
    WITH r AS (
        SELECT _index, _id, _source, CASE
            WHEN NOT json_valid(_source) THEN 'invalid_json'
            WHEN json_type(_source) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(_source, '$.k') IS NOT NULL AND json_type(_source, '$.k') <> 'VARCHAR' THEN 'bad_k'
            WHEN json_type(_source, '$.v') IS NOT NULL AND json_type(_source, '$.v') <> 'VARCHAR' THEN 'bad_v'
            END AS reason
        FROM index_docs WHERE _index IN ('kv', 'kv-archive'))
    SELECT _index, _id,
           CASE WHEN reason IS NULL THEN coalesce(json_extract_string(_source, '$.k'), '') END AS key,
           CASE WHEN reason IS NULL THEN coalesce(json_extract_string(_source, '$.v'), '') END AS val, reason
    FROM r
"""
PERSON_NAME_MATCH_SQL = f"""
    SELECT _id, full_name FROM ({TYPE_PERSON_DOCUMENTS_SQL})
    WHERE list_has_any(regexp_extract_all(lower(nfc_normalize(full_name)), '{_WORD}'), ['john', 'doe'])
"""
GET_DOCUMENT_BY_ID_SQL = """
    SELECT _index, _id, _source FROM index_docs
    WHERE _index = 'people' AND _id = (SELECT min(_id) FROM index_docs WHERE _index = 'people')
"""


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_docs")


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.type_people(_docs(spark, tables_dir).filter(F.col("_index") == "people"))


def decode_kv_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode kv and kv-archive documents; the written table also keeps the raw source of rejected ones."""
    dec = _decode(_docs(spark, tables_dir).filter(F.col("_index").isin("kv", "kv-archive")))
    path = run_dir(spark, "kv_decode")
    raw = F.when(F.col("reason").isNotNull(), F.col("_source"))
    dec.withColumn("_source", raw).write.parquet(path)
    return spark.read.schema(dec.schema).parquet(path).select("_index", "_id", "key", "val", "reason")


def kv_match_distinct(spark: SparkSession, tables_dir: str, q: str = DEFAULT_KV_QUERY, operator: str = "or") -> DataFrame:
    """Distinct (key, val) of kv documents whose key shares a token with ``q``."""
    return SE.kv_match_pairs(SE.kv_candidates(_docs(spark, tables_dir), "kv"), q, operator)


def bm25_kv_scores(spark: SparkSession, tables_dir: str, q: str = DEFAULT_KV_QUERY) -> DataFrame:
    """BM25 score of every kv document whose key matches ``q``."""
    return SE.kv_scores(SE.kv_candidates(_docs(spark, tables_dir), "kv"), q).select("_id", "key", "val", "score")


def top_hits(spark: SparkSession, tables_dir: str, q: str = DEFAULT_KV_QUERY, size: int = 10) -> DataFrame:
    """The ``size`` best-scored kv documents for ``q``."""
    scored = SE.kv_scores(SE.kv_candidates(_docs(spark, tables_dir), "kv"), q)
    return SE.top_hits(scored, size).select("rank", "_id", "key", "val", "score")


def type_person_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed person documents."""
    return _people(spark, tables_dir)


def person_age_range(spark: SparkSession, tables_dir: str, lo: int = AGE_LO, hi: int = AGE_HI) -> DataFrame:
    """People aged lo..hi, comparing numbers."""
    return SE.age_between(_people(spark, tables_dir), lo, hi)


def person_name_match(spark: SparkSession, tables_dir: str, q: str = DEFAULT_NAME_QUERY, operator: str = "or") -> DataFrame:
    """People whose name shares a word with ``q``."""
    return SE.name_match(_people(spark, tables_dir), q, operator)


def person_range_and_match(spark: SparkSession, tables_dir: str, q: str = DEFAULT_NAME_QUERY,
                           lo: int = AGE_LO, hi: int = AGE_HI) -> DataFrame:
    """People in the age range whose name matches, scored 1 + name relevance."""
    return SE.range_and_match(_people(spark, tables_dir), q, lo, hi)


def post_filter_hits(spark: SparkSession, tables_dir: str, q: str = DEFAULT_NAME_QUERY,
                     lo: int = AGE_LO, hi: int = AGE_HI) -> DataFrame:
    """Name hits with scores, kept when the age is in range."""
    return SE.post_filter(_people(spark, tables_dir), q, lo, hi)


def search_hit_summary(spark: SparkSession, tables_dir: str, q: str = DEFAULT_NAME_QUERY) -> DataFrame:
    """Hit total and best score of a name search."""
    return SE.hit_summary(_people(spark, tables_dir), q)


def get_document_by_id(spark: SparkSession, tables_dir: str, index: str = "people", doc_id: str | None = None) -> DataFrame:
    """One document by index and id; without an id, the index's smallest id is fetched."""
    docs = _docs(spark, tables_dir)
    if doc_id is None:
        doc_id = docs.filter(F.col("_index") == index).agg(F.min("_id")).first()[0]
        if doc_id is None:
            return docs.limit(0).select("_index", "_id", "_source")
    return SE.get_by_id(docs, index, doc_id)


def lookup_documents(spark: SparkSession, tables_dir: str, ids: list[str | None] | None = None) -> DataFrame:
    """The documents with the given ids, by default those of the best hits and one that another search showed."""
    if ids is None:
        ids = [r["_id"] for r in top_hits(spark, tables_dir).orderBy("rank").collect()] + ["tgnDF38BsesTlpGbYY0r"]
    return SE.look_up(_docs(spark, tables_dir), ids)


def index_document_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and distinct sources per index."""
    return SE.index_counts(_docs(spark, tables_dir))


def search_all_indices(spark: SparkSession, tables_dir: str, field: str = "k", q: str = DEFAULT_KV_QUERY) -> DataFrame:
    """One text match of ``field`` across every index."""
    return SE.search_field_everywhere(_docs(spark, tables_dir), field, q)
