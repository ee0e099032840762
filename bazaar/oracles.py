"""Check SQL (DuckDB dialect) by job name, for the jobs whose result plain SQL states exactly.

The statements live beside each job's code; this maps job names to them.
"""

from bazaar.plans import catalog, categories, feed, search

ORACLES: dict[str, str] = {
    "item_keys_from_search": catalog.ITEM_KEYS_FROM_SEARCH_SQL,
    "repeated_listings": catalog.REPEATED_LISTINGS_SQL,
    "crawl_reject_summary": catalog.CRAWL_REJECT_SUMMARY_SQL,
    "daily_crawl_volume": catalog.DAILY_CRAWL_VOLUME_SQL,
    "page_coverage": catalog.PAGE_COVERAGE_SQL,
    "crawl_status_summary": catalog.CRAWL_STATUS_SUMMARY_SQL,
    "best_sellers": catalog.BEST_SELLERS_SQL,
    "top_revenue": catalog.TOP_REVENUE_SQL,
    "sales_by_location": catalog.SALES_BY_LOCATION_SQL,
    "category_engagement": catalog.CATEGORY_ENGAGEMENT_SQL,
    "engagement_by_item_type": catalog.ENGAGEMENT_BY_ITEM_TYPE_SQL,
    "product_ratings": catalog.PRODUCT_RATINGS_SQL,
    "rating_histogram_by_category": catalog.RATING_HISTOGRAM_BY_CATEGORY_SQL,
    "location_category_rollup": catalog.LOCATION_CATEGORY_ROLLUP_SQL,
    "discount_consistency": catalog.DISCOUNT_CONSISTENCY_SQL,
    "top_discounts": catalog.TOP_DISCOUNTS_SQL,
    "shop_summary": catalog.SHOP_SUMMARY_SQL,
    "sales_by_subcategory": catalog.SALES_BY_SUBCATEGORY_SQL,
    "items_missing_details": catalog.ITEMS_MISSING_DETAILS_SQL,
    "item_price_changes": catalog.ITEM_PRICE_CHANGES_SQL,
    "trending_items": catalog.TRENDING_ITEMS_SQL,
    "stream_latest_item_state": catalog.LATEST_ITEM_STATE_SQL,
    "upsert_item_snapshots": catalog.UPSERT_ITEM_SNAPSHOTS_SQL,
    "shop_voucher_summary": catalog.SHOP_VOUCHER_SUMMARY_SQL,
    "voucher_reach": catalog.VOUCHER_REACH_SQL,
    "categories_from_responses": categories.CATEGORIES_FROM_RESPONSES_SQL,
    "category_csv_round_trip": categories.CATEGORIES_FROM_RESPONSES_SQL,
    "slice_categories": categories.SLICE_CATEGORIES_SQL,
    "upsert_category_snapshots": categories.UPSERT_CATEGORY_SNAPSHOTS_SQL,
    "decode_kv_documents": search.DECODE_KV_DOCUMENTS_SQL,
    "person_name_match": search.PERSON_NAME_MATCH_SQL,
    "distinct_kv": feed.DISTINCT_KV_SQL,
    "kv_key_conflicts": feed.KV_KEY_CONFLICTS_SQL,
    "preview_landed_kv": feed.PREVIEW_LANDED_KV_SQL,
    "list_topic_records": feed.LIST_TOPIC_RECORDS_SQL,
    "lines_to_kv_topic": feed.LINES_TO_KV_TOPIC_SQL,
    "late_topic_records": feed.LATE_TOPIC_RECORDS_SQL,
    "kv_topic_to_parquet": feed.LANDED_KV_SQL,
    "replay_kv_topic": feed.LANDED_KV_SQL,
    "dedupe_topic_records": feed.UNIQUE_RECORDS_SQL,
    "records_per_minute": feed.RECORDS_PER_MINUTE_SQL,
    "kv_value_history": feed.KV_VALUE_HISTORY_SQL,
    "index_document_counts": search.INDEX_DOCUMENT_COUNTS_SQL,
    "get_document_by_id": search.GET_DOCUMENT_BY_ID_SQL,
    "type_person_documents": search.TYPE_PERSON_DOCUMENTS_SQL,
    "person_age_range": search.PERSON_AGE_RANGE_SQL,
    "kv_match_distinct": search.KV_MATCH_DISTINCT_SQL,
    "search_all_indices": search.SEARCH_ALL_INDICES_SQL,
}
