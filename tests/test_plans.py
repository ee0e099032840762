"""Every job of bazaar.plans over the smallest landed tables: it runs and returns its declared columns."""

import os
import tempfile
from collections import Counter

import pytest

from bazaar.plans import catalog, catalog_flow, categories, feed, search, state

COLUMNS = {
    catalog.best_sellers: "topic rank itemid shopid units",
    catalog.top_revenue: "topic rank itemid shopid revenue category_revenue",
    catalog.top_discounts: "topic rank itemid shopid discount_rate",
    catalog.product_ratings: "itemid shopid rating_star n_ratings",
    catalog.sales_by_location: "shop_location units n_items",
    catalog.category_engagement: "topic likes comments engagement n_items rank",
    catalog.engagement_by_item_type: "item_type likes comments engagement n_items rank",
    catalog.shop_summary: "shopid n_items units revenue n_rated n_topics",
    catalog.rating_histogram_by_category: "topic stars n_ratings",
    catalog.shop_voucher_summary: "shopid promotionid voucher_code discount_value min_spend n_items",
    catalog.item_keys_from_search: "match_id newest fetched_at position itemid shopid",
    catalog.items_from_details: " ".join(catalog.C.ITEM_COLUMNS),
    catalog.items_to_category_csv: " ".join(catalog.C.ITEM_COLUMNS),
    catalog.items_to_json_topic: "topic itemid shopid value",
    catalog.page_coverage: "catid newest status n_fetches",
    catalog.project_item_attributes: " ".join(catalog.ITEM_ATTRIBUTES),
    catalog.upsert_item_snapshots: "itemid shopid name price price_before_discount discount historical_sold liked_count cmt_count shop_location fetched_at",
    catalog.item_price_changes: "itemid shopid fetched_at old_price new_price change_pct",
    catalog.crawl_status_summary: "catid n_ok n_empty n_failed n_missing n_fetches first_gap",
    catalog.repeated_listings: "itemid shopid n_listings n_pages n_categories",
    catalog.items_missing_details: "itemid shopid n_listings n_detail_rows last_status",
    catalog.discount_consistency: "itemid shopid discount stated_pct implied_pct price price_before_discount",
    catalog.crawl_reject_summary: "source reason n_rows n_http_error",
    catalog.sales_by_subcategory: "catid display_name n_items units revenue",
    catalog.location_category_rollup: "level topic shop_location units n_items",
    catalog.daily_crawl_volume: "endpoint day n_rows n_usable usable_share",
    catalog.trending_items: "topic rank itemid shopid growth first_at last_at",
    catalog.approx_price_quantiles: "topic n_items p50 p90",
    catalog.approx_top_shops: "shopid listings_est",
    catalog.item_name_search: "rank itemid shopid name score",
    catalog.category_sales_rollup: "catid n_items units revenue",
    catalog.shop_price_dispersion: "topic shopid n_items min_price p25 p50 p75 max_price category_median median_vs_category",
    catalog.voucher_reach: "shopid promotionid n_items n_topics units revenue",
    catalog.item_text_search: "rank itemid shopid name score",
    catalog.daily_category_sales: "topic day n_items units revenue",
    catalog.category_price_index: "topic day n_items price_index",
    catalog.search_rank_history: "match_id itemid shopid day rank prev_day prev_rank rise",
    catalog_flow.catalog_end_to_end: "topic display_name n_items units revenue best_seller top_revenue top_discount n_ratings engagement",
    feed.locate_addresses: "address prefix_len place",
    categories.categories_from_responses: "position catid parent_catid name display_name image unselected_image selected_image level children block_buyer_platform",
    categories.slice_categories: "position catid parent_catid name display_name image unselected_image selected_image level children block_buyer_platform",
    categories.category_csv_round_trip: "position catid parent_catid name display_name image unselected_image selected_image level children block_buyer_platform",
    categories.upsert_category_snapshots: "catid name display_name level first_seen last_seen active",
    categories.category_snapshot_changes: "fetched_at catid change old_display_name new_display_name",
    categories.category_tree: "catid root_catid depth path",
    feed.lines_to_kv_topic: "key val",
    feed.kv_topic_to_parquet: "key val partition offset timestamp",
    feed.replay_kv_topic: "key val partition offset timestamp",
    feed.stream_batch_counts: "batch_id n_records logged_at",
    feed.distinct_kv: "key val",
    feed.kv_key_conflicts: "key n_values n_records",
    feed.preview_landed_kv: "rank key val partition offset",
    feed.list_topic_records: "partition offset key value timestamp",
    feed.landed_kv_to_index: "_index load_id _id _source",
    feed.kv_end_to_end: "key val",
    feed.send_partitions_to_store: "partition sent failed",
    feed.late_topic_records: "topic partition offset timestamp prior_max lag_seconds",
    feed.approx_distinct_keys_per_topic: "topic n_records keys_est values_est",
    feed.dedupe_topic_records: "topic partition offset key value timestamp timestampType",
    feed.records_per_minute: "topic window_start n_records n_keys n_null_values",
    feed.item_topic_to_table: "partition offset itemid shopid topic price price_before_discount historical_sold sold global_sold liked_count cmt_count item_type name discount item_status shop_location item_rating shop_vouchers categories",
    feed.kv_value_history: "key seq val first_seen last_seen n_records",
    search.decode_kv_documents: "_index _id key val reason",
    search.kv_match_distinct: "key val",
    search.bm25_kv_scores: "_id key val score",
    search.top_hits: "rank _id key val score",
    search.type_person_documents: "_id full_name age date_of_birth birth_date",
    search.person_age_range: "_id full_name age",
    search.person_name_match: "_id full_name",
    search.person_range_and_match: "_id full_name age score",
    search.post_filter_hits: "_id full_name age score",
    search.search_hit_summary: "total max_score",
    search.get_document_by_id: "_index _id _source",
    search.index_document_counts: "_index n_docs n_distinct_sources",
    search.search_all_indices: "_index _id field_value",
    state.stream_latest_item_state: "itemid shopid price historical_sold liked_count cmt_count fetched_at",
}


@pytest.mark.parametrize("job", list(COLUMNS), ids=lambda j: j.__name__)
def test_job_runs_with_its_columns(spark, tables_root, job):
    df = job(spark, os.path.join(tables_root, "sf0.001"))
    assert df.columns == COLUMNS[job].split()
    df.write.format("noop").mode("overwrite").save()


def test_reports_read_a_written_item_table(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="bazaar-items-")
    catalog.items_from_details(spark, tables, out_dir=out)
    path = os.path.join(out, "items")
    for job in (catalog.best_sellers, catalog.shop_summary, catalog.sales_by_location, catalog.category_sales_rollup):
        direct = Counter(map(tuple, job(spark, tables).collect()))
        via_table = Counter(map(tuple, job(spark, tables, items_table=path).collect()))
        assert direct == via_table


def test_projection_fails_on_a_missing_attribute(spark, tables_root):
    with pytest.raises(ValueError, match="no_such_field"):
        catalog.project_item_attributes(spark, os.path.join(tables_root, "sf0.001"), names=["itemid", "no_such_field"])


def test_command_line_runs_a_job(spark, tables_root, scratch):
    from bazaar.__main__ import find_job, main

    out = os.path.join(scratch, "out")
    main(["top_discounts", os.path.join(tables_root, "sf0.001"), out, "--param", "k=2"])
    df = spark.read.parquet(out)
    assert df.columns == ["topic", "rank", "itemid", "shopid", "discount_rate"]
    assert df.agg({"rank": "max"}).first()[0] <= 2
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_command_line_parameters_take_the_declared_type():
    from bazaar.__main__ import job_parameters

    assert job_parameters(search.top_hits, ["q=2001", "size=3"]) == {"q": "2001", "size": 3}
    assert job_parameters(catalog.project_item_attributes, ["names=itemid,price"]) == {"names": ["itemid", "price"]}
    assert job_parameters(feed.late_topic_records, ["threshold=5"]) == {"threshold": 5.0}
    with pytest.raises(SystemExit):
        job_parameters(search.top_hits, ["nothing=1"])


def test_feed_from_a_text_file(spark, scratch):
    path = os.path.join(scratch, "feed.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("a\tx y\nno tab\nb\t1\r\n")
    got = feed.lines_to_kv_topic(spark, scratch, lines_path=path).collect()
    assert sorted(map(tuple, got)) == [("a", "x y"), ("b", "1")]
