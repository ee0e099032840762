"""Jobs with check SQL, compared with DuckDB over the same tables."""

import collections
import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from bazaar import oracles
from bazaar.plans import catalog, categories, feed, search, state

JOBS = {
    "item_keys_from_search": catalog.item_keys_from_search,
    "repeated_listings": catalog.repeated_listings,
    "crawl_reject_summary": catalog.crawl_reject_summary,
    "daily_crawl_volume": catalog.daily_crawl_volume,
    "page_coverage": catalog.page_coverage,
    "crawl_status_summary": catalog.crawl_status_summary,
    "best_sellers": catalog.best_sellers,
    "top_revenue": catalog.top_revenue,
    "sales_by_location": catalog.sales_by_location,
    "category_engagement": catalog.category_engagement,
    "engagement_by_item_type": catalog.engagement_by_item_type,
    "product_ratings": catalog.product_ratings,
    "rating_histogram_by_category": catalog.rating_histogram_by_category,
    "location_category_rollup": catalog.location_category_rollup,
    "discount_consistency": catalog.discount_consistency,
    "top_discounts": catalog.top_discounts,
    "shop_summary": catalog.shop_summary,
    "sales_by_subcategory": catalog.sales_by_subcategory,
    "items_missing_details": catalog.items_missing_details,
    "item_price_changes": catalog.item_price_changes,
    "trending_items": catalog.trending_items,
    "stream_latest_item_state": state.stream_latest_item_state,
    "upsert_item_snapshots": catalog.upsert_item_snapshots,
    "shop_voucher_summary": catalog.shop_voucher_summary,
    "voucher_reach": catalog.voucher_reach,
    "categories_from_responses": categories.categories_from_responses,
    "category_csv_round_trip": categories.category_csv_round_trip,
    "slice_categories": categories.slice_categories,
    "upsert_category_snapshots": categories.upsert_category_snapshots,
    "decode_kv_documents": search.decode_kv_documents,
    "person_name_match": search.person_name_match,
    "distinct_kv": feed.distinct_kv,
    "kv_key_conflicts": feed.kv_key_conflicts,
    "preview_landed_kv": feed.preview_landed_kv,
    "list_topic_records": feed.list_topic_records,
    "lines_to_kv_topic": feed.lines_to_kv_topic,
    "late_topic_records": feed.late_topic_records,
    "kv_topic_to_parquet": feed.kv_topic_to_parquet,
    "replay_kv_topic": feed.replay_kv_topic,
    "dedupe_topic_records": feed.dedupe_topic_records,
    "records_per_minute": feed.records_per_minute,
    "kv_value_history": feed.kv_value_history,
    "index_document_counts": search.index_document_counts,
    "get_document_by_id": search.get_document_by_id,
    "type_person_documents": search.type_person_documents,
    "person_age_range": search.person_age_range,
    "kv_match_distinct": search.kv_match_distinct,
    "search_all_indices": search.search_all_indices,
}
TABLES = ["feed_lines", "topic_records", "index_docs", "category_responses", "search_responses", "detail_responses"]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc)
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module")
def tables(tables_root):
    return os.path.join(tables_root, "sf0.01")


@pytest.mark.parametrize("name", sorted(oracles.ORACLES))
def test_job_equals_check_sql(spark, tables, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t)}.parquet')")
    want = con.execute(oracles.ORACLES[name]).fetchall()
    got = [tuple(r) for r in JOBS[name](spark, tables).collect()]
    assert _bag(got) == _bag(want)
