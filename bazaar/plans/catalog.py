"""Catalog crawl jobs: search pages to item keys, details to the item table, and the reports on it."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaar.functions.text import bm25_hits, query_tokens, tokens
from bazaar.functions.time import utc_day
from bazaar.operators import analytics as A
from bazaar.operators import categories as CAT
from bazaar.operators import crawl as C
from bazaar.operators import trends
from bazaar.operators.asof import latest_before
from bazaar.operators.audit import unequal_buckets
from bazaar.operators.offers import cheaper_offers
from bazaar.operators.search import top_hits
from bazaar.plans.categories import category_tree
from bazaar.plans.item_index import latest_messages
from bazaar.plans.workspace import run_dir, saved, shared_root, split_outcomes
from bazaar.sources import csv as csvio
from bazaar.sources.tables import read_table
from bazaar.sources.topics import publish, read_records

ITEM_DDL = (
    "topic string, itemid bigint, shopid bigint, name string, price bigint, "
    "price_before_discount bigint, discount string, historical_sold bigint, sold bigint, "
    "global_sold bigint, item_status string, "
    f"item_rating {C.ITEM_RATING_TYPE}, liked_count bigint, cmt_count bigint, item_type bigint, "
    f"shop_location string, shop_vouchers {C.SHOP_VOUCHERS_TYPE}, categories {C.CATEGORIES_TYPE}, "
    "fetched_at timestamp"
)


def item_schema() -> StructType:
    """The item table's schema (built on demand: parsing DDL needs a session)."""
    return StructType.fromDDL(ITEM_DDL)


# The seventeen item attributes the catalog producer keeps, in its order.
ITEM_ATTRIBUTES = [
    "itemid", "shopid", "price_before_discount", "price", "discount", "historical_sold", "sold",
    "name", "item_status", "item_rating", "liked_count", "cmt_count", "item_type", "shop_location",
    "global_sold", "shop_vouchers", "categories",
]
OFFSET_STOP = 7980
OFFSET_STEP = 60

# Check SQL (DuckDB) over the landed tables registered as views under their names.
_JSON_INT = "(json_type({v}) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string({v}, '$') AS BIGINT) IS NOT NULL)"
CLASSIFIED_PAGES_SQL = f"""
    SELECT *, CASE
        WHEN body IS NULL THEN 'no_response'
        WHEN NOT json_valid(body) THEN 'invalid_json'
        WHEN json_type(body) <> 'OBJECT' THEN 'invalid_json'
        WHEN json_type(body, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'no_items'
        WHEN NOT list_bool_and(list_transform(CAST(json_extract(body, '$.items') AS JSON[]), lambda e:
                 coalesce(json_type(e, '$.item_basic') = 'OBJECT', false)
                 AND coalesce({_JSON_INT.format(v="json_extract(e, '$.item_basic.itemid')")}, false)
                 AND coalesce({_JSON_INT.format(v="json_extract(e, '$.item_basic.shopid')")}, false)))
             THEN 'bad_element' END AS reason
    FROM search_responses
"""
ITEM_KEYS_FROM_SEARCH_SQL = f"""
    WITH g AS (SELECT match_id, newest, fetched_at, CAST(json_extract(body, '$.items') AS JSON[]) AS items
               FROM ({CLASSIFIED_PAGES_SQL}) WHERE reason IS NULL)
    SELECT match_id, newest, fetched_at, CAST(i - 1 AS INTEGER) AS position,
           CAST(json_extract_string(items[i], '$.item_basic.itemid') AS BIGINT) AS itemid,
           CAST(json_extract_string(items[i], '$.item_basic.shopid') AS BIGINT) AS shopid
    FROM g, range(1, len(items) + 1) AS t(i)
"""
REPEATED_LISTINGS_SQL = f"""
    SELECT itemid, shopid, count(*) AS n_listings, count(DISTINCT (match_id, newest)) AS n_pages,
           count(DISTINCT match_id) AS n_categories
    FROM ({ITEM_KEYS_FROM_SEARCH_SQL}) GROUP BY itemid, shopid
    HAVING count(DISTINCT (match_id, newest)) > 1 OR count(DISTINCT match_id) > 1
"""
CLASSIFIED_DETAILS_SQL = """
    SELECT *, CASE
        WHEN body IS NULL THEN 'no_response'
        WHEN NOT json_valid(body) THEN 'invalid_json'
        WHEN json_type(body) <> 'OBJECT' THEN 'invalid_json'
        WHEN json_type(body, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data' END AS reason
    FROM detail_responses
"""
def _long_sql(path: str) -> str:
    """DuckDB expression: the detail field at ``path`` as BIGINT under the item typing rules."""
    v = f"json_extract(body, '{path}')"
    return (f"CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string({v}, '$') AS BIGINT) "
            f"WHEN json_type({v}) = 'VARCHAR' AND regexp_full_match(json_extract_string({v}, '$'), '[0-9]+') "
            f"THEN TRY_CAST(json_extract_string({v}, '$') AS BIGINT) END")


ITEMS_SQL = f"""
    WITH latest AS (
        SELECT itemid, shopid, fetched_at, body FROM ({CLASSIFIED_DETAILS_SQL}) WHERE reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY itemid, shopid ORDER BY fetched_at DESC, body DESC) = 1),
    keys AS (SELECT DISTINCT CAST(match_id AS VARCHAR) AS topic, itemid, shopid FROM ({ITEM_KEYS_FROM_SEARCH_SQL}))
    SELECT keys.topic, latest.itemid, latest.shopid, latest.fetched_at, latest.body,
           json_extract_string(body, '$.data.name') AS name,
           json_extract_string(body, '$.data.discount') AS discount,
           json_extract_string(body, '$.data.shop_location') AS shop_location,
           {_long_sql('$.data.price')} AS price,
           {_long_sql('$.data.price_before_discount')} AS price_before_discount,
           {_long_sql('$.data.historical_sold')} AS historical_sold,
           {_long_sql('$.data.liked_count')} AS liked_count,
           {_long_sql('$.data.cmt_count')} AS cmt_count,
           {_long_sql('$.data.item_type')} AS item_type,
           CASE WHEN json_type(body, '$.data.item_rating') = 'OBJECT'
                THEN TRY_CAST(json_extract_string(body, '$.data.item_rating.rating_star') AS DOUBLE) END AS rating_star,
           CASE WHEN json_type(body, '$.data.item_rating.rating_count') = 'ARRAY'
                THEN CAST(json_extract(body, '$.data.item_rating.rating_count') AS BIGINT[]) END AS rating_count,
           TRY_CAST(json_extract_string(body, '$.data.categories[1].catid') AS BIGINT) AS sub_catid,
           json_extract_string(body, '$.data.categories[1].display_name') AS sub_name
    FROM keys JOIN latest USING (itemid, shopid)
"""
USABLE_DETAILS_SQL = f"""
    SELECT itemid, shopid, fetched_at, body, {_long_sql('$.data.price')} AS price,
           {_long_sql('$.data.historical_sold')} AS historical_sold
    FROM ({CLASSIFIED_DETAILS_SQL}) WHERE reason IS NULL
"""
ITEMS_ONE_SQL = f"SELECT * EXCLUDE (topic) FROM ({ITEMS_SQL}) QUALIFY row_number() OVER (PARTITION BY itemid, shopid ORDER BY topic) = 1"
BEST_SELLERS_SQL = f"""
    SELECT topic, CAST(rank AS INTEGER) AS rank, itemid, shopid, units FROM (
        SELECT topic, itemid, shopid, coalesce(historical_sold, 0) AS units,
               row_number() OVER (PARTITION BY topic ORDER BY coalesce(historical_sold, 0) DESC, itemid, shopid) AS rank
        FROM ({ITEMS_SQL})) WHERE rank <= 10
"""
TOP_REVENUE_SQL = f"""
    WITH r AS (SELECT topic, itemid, shopid,
                      CAST(coalesce(price, 0) AS DECIMAL(38, 0)) * coalesce(historical_sold, 0) AS revenue
               FROM ({ITEMS_SQL}))
    SELECT topic, CAST(rank AS INTEGER) AS rank, itemid, shopid, revenue, category_revenue FROM (
        SELECT *, row_number() OVER (PARTITION BY topic ORDER BY revenue DESC, itemid, shopid) AS rank,
               sum(revenue) OVER (PARTITION BY topic) AS category_revenue
        FROM r) WHERE rank <= 10
"""
SALES_BY_LOCATION_SQL = f"""
    SELECT shop_location, sum(coalesce(historical_sold, 0)) AS units, count(*) AS n_items
    FROM ({ITEMS_ONE_SQL}) GROUP BY shop_location
"""
CATEGORY_ENGAGEMENT_SQL = f"""
    SELECT topic, likes, comments, likes + comments AS engagement, n_items,
           CAST(row_number() OVER (ORDER BY likes + comments DESC, topic) AS INTEGER) AS rank
    FROM (SELECT topic, sum(coalesce(liked_count, 0)) AS likes, sum(coalesce(cmt_count, 0)) AS comments,
                 count(*) AS n_items FROM ({ITEMS_SQL}) GROUP BY topic)
"""
ENGAGEMENT_BY_ITEM_TYPE_SQL = f"""
    SELECT item_type, likes, comments, likes + comments AS engagement, n_items,
           CAST(row_number() OVER (ORDER BY likes + comments DESC, item_type NULLS LAST) AS INTEGER) AS rank
    FROM (SELECT item_type, sum(coalesce(liked_count, 0)) AS likes, sum(coalesce(cmt_count, 0)) AS comments,
                 count(*) AS n_items FROM ({ITEMS_ONE_SQL}) GROUP BY item_type)
"""
PRODUCT_RATINGS_SQL = f"""
    SELECT itemid, shopid, CASE WHEN n > 0 THEN rating_star END AS rating_star, n AS n_ratings
    FROM (SELECT itemid, shopid, rating_star, coalesce(rating_count[1], 0) AS n FROM ({ITEMS_ONE_SQL}))
"""
RATING_HISTOGRAM_BY_CATEGORY_SQL = f"""
    SELECT topic, CAST(stars AS INTEGER) AS stars, sum(coalesce(rating_count[stars + 1], 0)) AS n_ratings
    FROM ({ITEMS_SQL}), range(1, 6) AS s(stars) GROUP BY topic, stars
"""
LOCATION_CATEGORY_ROLLUP_SQL = f"""
    SELECT CAST(CASE grouping(topic, shop_location) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
           topic, shop_location, sum(coalesce(historical_sold, 0)) AS units, count(*) AS n_items
    FROM ({ITEMS_SQL}) GROUP BY ROLLUP (topic, shop_location)
"""
DISCOUNT_CONSISTENCY_SQL = f"""
    WITH x AS (
        SELECT itemid, shopid, discount, price, price_before_discount,
               CASE WHEN regexp_full_match(discount, '[0-9]+%') THEN TRY_CAST(rtrim(discount, '%') AS INTEGER) END AS stated_pct,
               CASE WHEN price_before_discount > 0 AND price IS NOT NULL THEN CAST(round(
                   CAST(price_before_discount - price AS DECIMAL(38, 10)) * 100 / price_before_discount, 0) AS INTEGER) END AS implied_pct
        FROM ({ITEMS_ONE_SQL}))
    SELECT itemid, shopid, discount, stated_pct, implied_pct, price, price_before_discount FROM x
    WHERE (stated_pct IS NOT NULL AND implied_pct IS NOT NULL AND abs(stated_pct - implied_pct) > 1)
       OR (stated_pct IS NOT NULL AND implied_pct IS NULL)
"""
TOP_DISCOUNTS_SQL = f"""
    WITH r AS (SELECT topic, itemid, shopid,
                      CASE WHEN price_before_discount > 0 AND price IS NOT NULL
                           THEN CAST(price_before_discount - price AS DOUBLE) / price_before_discount ELSE 0.0 END AS discount_rate
               FROM ({ITEMS_SQL}))
    SELECT topic, CAST(rank AS INTEGER) AS rank, itemid, shopid, discount_rate FROM (
        SELECT *, row_number() OVER (PARTITION BY topic ORDER BY round(discount_rate, 6) DESC, itemid, shopid) AS rank
        FROM r) WHERE rank <= 10
"""
SHOP_SUMMARY_SQL = f"""
    WITH one AS ({ITEMS_ONE_SQL}),
    t AS (SELECT shopid, count(DISTINCT topic) AS n_topics FROM ({ITEMS_SQL}) GROUP BY shopid),
    a AS (SELECT shopid, count(*) AS n_items, sum(coalesce(historical_sold, 0)) AS units,
                 sum(CAST(coalesce(price, 0) AS DECIMAL(38, 0)) * coalesce(historical_sold, 0)) AS revenue,
                 count(*) FILTER (WHERE coalesce(rating_count[1], 0) > 0) AS n_rated
          FROM one GROUP BY shopid)
    SELECT a.shopid, n_items, units, revenue, n_rated, coalesce(n_topics, 0) AS n_topics FROM a LEFT JOIN t USING (shopid)
"""
SALES_BY_SUBCATEGORY_SQL = f"""
    WITH one AS (SELECT *, CASE WHEN sub_catid IS NOT NULL THEN sub_name END AS sub_display FROM ({ITEMS_ONE_SQL})),
    names AS (SELECT sub_catid, first(sub_display ORDER BY n DESC, sub_display) AS display_name
              FROM (SELECT sub_catid, sub_display, count(*) AS n FROM one WHERE sub_catid IS NOT NULL
                    GROUP BY sub_catid, sub_display)
              GROUP BY sub_catid)
    SELECT one.sub_catid AS catid, any_value(names.display_name) AS display_name, count(*) AS n_items,
           sum(coalesce(historical_sold, 0)) AS units,
           sum(CAST(coalesce(price, 0) AS DECIMAL(38, 0)) * coalesce(historical_sold, 0)) AS revenue
    FROM one LEFT JOIN names ON one.sub_catid = names.sub_catid GROUP BY one.sub_catid
"""
ITEMS_MISSING_DETAILS_SQL = f"""
    WITH k AS (SELECT itemid, shopid, count(*) AS n_listings FROM ({ITEM_KEYS_FROM_SEARCH_SQL}) GROUP BY itemid, shopid),
    usable AS (SELECT DISTINCT itemid, shopid FROM ({CLASSIFIED_DETAILS_SQL}) WHERE reason IS NULL),
    det AS (SELECT itemid, shopid, count(*) AS n_detail_rows,
                   first(http_status ORDER BY fetched_at DESC, http_status DESC NULLS LAST) AS last_status
            FROM detail_responses GROUP BY itemid, shopid)
    SELECT k.itemid, k.shopid, n_listings, coalesce(n_detail_rows, 0) AS n_detail_rows,
           CAST(last_status AS INTEGER) AS last_status
    FROM k LEFT JOIN det USING (itemid, shopid)
    WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.itemid = k.itemid AND u.shopid = k.shopid)
"""
ITEM_PRICE_CHANGES_SQL = f"""
    WITH one AS (SELECT itemid, shopid, fetched_at, arg_max(price, body) AS price
                 FROM ({USABLE_DETAILS_SQL}) WHERE price IS NOT NULL GROUP BY itemid, shopid, fetched_at),
    l AS (SELECT *, lag(price) OVER (PARTITION BY itemid, shopid ORDER BY fetched_at) AS old_price FROM one)
    SELECT itemid, shopid, fetched_at, old_price, price AS new_price,
           CASE WHEN old_price <> 0 THEN CAST(price - old_price AS DOUBLE) * 100.0 / old_price END AS change_pct
    FROM l WHERE old_price IS NOT NULL AND old_price <> price
"""
TRENDING_ITEMS_SQL = f"""
    WITH span AS (
        SELECT itemid, shopid,
               first(historical_sold ORDER BY fetched_at, body DESC) AS first_sold, min(fetched_at) AS first_at,
               first(historical_sold ORDER BY fetched_at DESC, body DESC) AS last_sold, max(fetched_at) AS last_at
        FROM ({USABLE_DETAILS_SQL}) GROUP BY itemid, shopid),
    listed AS (SELECT DISTINCT CAST(match_id AS VARCHAR) AS topic, itemid, shopid FROM ({ITEM_KEYS_FROM_SEARCH_SQL})),
    g AS (SELECT topic, itemid, shopid, coalesce(last_sold, 0) - coalesce(first_sold, 0) AS growth, first_at, last_at
          FROM listed JOIN span USING (itemid, shopid))
    SELECT topic, CAST(rank AS INTEGER) AS rank, itemid, shopid, growth, first_at, last_at FROM (
        SELECT *, row_number() OVER (PARTITION BY topic ORDER BY growth DESC, itemid, shopid) AS rank FROM g)
    WHERE rank <= 10
"""
_TEXT_FIELDS_SQL = ", ".join(f"json_extract_string(body, '$.data.{f}') AS {f}" for f in ("name", "discount", "shop_location"))
_LONG_FIELDS_SQL = ", ".join(f"{_long_sql('$.data.' + f)} AS {f}" for f in (
    "price", "price_before_discount", "historical_sold", "liked_count", "cmt_count"))
LATEST_ITEM_STATE_SQL = f"""
    SELECT itemid, shopid, price, historical_sold, liked_count, cmt_count, fetched_at FROM (
        SELECT itemid, shopid, fetched_at, {_LONG_FIELDS_SQL}
        FROM ({CLASSIFIED_DETAILS_SQL}) WHERE reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY itemid, shopid ORDER BY fetched_at DESC, body DESC) = 1)
"""
UPSERT_ITEM_SNAPSHOTS_SQL = f"""
    WITH u AS (SELECT itemid, shopid, fetched_at, body, {_TEXT_FIELDS_SQL}, {_LONG_FIELDS_SQL}
               FROM ({CLASSIFIED_DETAILS_SQL}) WHERE reason IS NULL),
    o AS (SELECT * FROM u WHERE fetched_at < TIMESTAMPTZ '2026-11-16 00:00:00+00'
          QUALIFY row_number() OVER (PARTITION BY itemid, shopid ORDER BY fetched_at DESC, body DESC) = 1),
    n AS (SELECT * FROM u WHERE fetched_at >= TIMESTAMPTZ '2026-11-16 00:00:00+00'
          QUALIFY row_number() OVER (PARTITION BY itemid, shopid ORDER BY fetched_at DESC, body DESC) = 1)
    SELECT coalesce(n.itemid, o.itemid) AS itemid, coalesce(n.shopid, o.shopid) AS shopid,
           coalesce(n.name, o.name) AS name, coalesce(n.price, o.price) AS price,
           coalesce(n.price_before_discount, o.price_before_discount) AS price_before_discount,
           coalesce(n.discount, o.discount) AS discount, coalesce(n.historical_sold, o.historical_sold) AS historical_sold,
           coalesce(n.liked_count, o.liked_count) AS liked_count, coalesce(n.cmt_count, o.cmt_count) AS cmt_count,
           coalesce(n.shop_location, o.shop_location) AS shop_location,
           CASE WHEN n.itemid IS NOT NULL THEN n.fetched_at ELSE o.fetched_at END AS fetched_at
    FROM o FULL OUTER JOIN n ON o.itemid = n.itemid AND o.shopid = n.shopid
"""
_VOUCHERS_SQL = f"""
    SELECT topic, itemid, shopid, fetched_at, historical_sold, price,
           TRY_CAST(json_extract_string(v, '$.promotionid') AS BIGINT) AS promotionid,
           json_extract_string(v, '$.voucher_code') AS voucher_code,
           TRY_CAST(json_extract_string(v, '$.discount_value') AS BIGINT) AS discount_value,
           TRY_CAST(json_extract_string(v, '$.min_spend') AS BIGINT) AS min_spend
    FROM (SELECT *, CAST(json_extract(body, '$.data.shop_vouchers') AS JSON[]) AS vs FROM ({ITEMS_SQL})),
         unnest(vs) AS t(v)
"""
SHOP_VOUCHER_SUMMARY_SQL = f"""
    WITH v AS (SELECT DISTINCT itemid, shopid, fetched_at, promotionid, voucher_code, discount_value, min_spend
               FROM ({_VOUCHERS_SQL}) WHERE promotionid IS NOT NULL)
    SELECT shopid, promotionid,
           first(voucher_code ORDER BY fetched_at DESC, itemid, voucher_code DESC, discount_value DESC, min_spend DESC) AS voucher_code,
           first(discount_value ORDER BY fetched_at DESC, itemid, voucher_code DESC, discount_value DESC, min_spend DESC) AS discount_value,
           first(min_spend ORDER BY fetched_at DESC, itemid, voucher_code DESC, discount_value DESC, min_spend DESC) AS min_spend,
           count(DISTINCT itemid) AS n_items
    FROM v GROUP BY shopid, promotionid
"""
VOUCHER_REACH_SQL = f"""
    WITH v AS (SELECT DISTINCT topic, itemid, shopid, historical_sold, price, promotionid
               FROM ({_VOUCHERS_SQL}) WHERE promotionid IS NOT NULL),
    per_item AS (SELECT DISTINCT shopid, promotionid, itemid, coalesce(historical_sold, 0) AS units,
                        CAST(coalesce(price, 0) AS DECIMAL(38, 0)) * coalesce(historical_sold, 0) AS revenue FROM v)
    SELECT p.shopid, p.promotionid, count(*) AS n_items, any_value(t.n_topics) AS n_topics, sum(units) AS units,
           sum(revenue) AS revenue
    FROM per_item p JOIN (SELECT shopid, promotionid, count(DISTINCT topic) AS n_topics FROM v GROUP BY ALL) t
      ON p.shopid = t.shopid AND p.promotionid = t.promotionid
    GROUP BY p.shopid, p.promotionid
"""
CRAWL_REJECT_SUMMARY_SQL = f"""
    WITH r AS (
        SELECT 'search' AS source, reason, http_status FROM ({CLASSIFIED_PAGES_SQL}) WHERE reason IS NOT NULL
        UNION ALL
        SELECT 'detail', reason, http_status FROM ({CLASSIFIED_DETAILS_SQL}) WHERE reason IS NOT NULL)
    SELECT source, reason, count(*) AS n_rows,
           count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS n_http_error
    FROM r GROUP BY source, reason
"""
_CATEGORY_LIST_OK = """CASE WHEN body IS NOT NULL AND json_valid(body)
        THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.data.category_list') = 'ARRAY', false)
        ELSE false END"""
USABLE_CATEGORY_LISTS_SQL = f"SELECT fetched_at, body FROM category_responses WHERE {_CATEGORY_LIST_OK}"
DAILY_CRAWL_VOLUME_SQL = f"""
    WITH r AS (
        SELECT 'category' AS endpoint, fetched_at, {_CATEGORY_LIST_OK} AS ok
        FROM category_responses
        UNION ALL SELECT 'search', fetched_at, reason IS NULL FROM ({CLASSIFIED_PAGES_SQL})
        UNION ALL SELECT 'detail', fetched_at, reason IS NULL FROM ({CLASSIFIED_DETAILS_SQL}))
    SELECT endpoint, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS n_rows,
           count(*) FILTER (WHERE ok) AS n_usable,
           CAST(count(*) FILTER (WHERE ok) AS DOUBLE) / count(*) AS usable_share
    FROM r GROUP BY endpoint, day
"""
PAGE_COVERAGE_SQL = f"""
    WITH latest AS (SELECT body FROM ({USABLE_CATEGORY_LISTS_SQL}) ORDER BY fetched_at DESC, body DESC LIMIT 1),
    cats AS (SELECT DISTINCT CAST(json_extract_string(c, '$.catid') AS BIGINT) AS catid
             FROM latest, unnest(CAST(json_extract(body, '$.data.category_list') AS JSON[])) AS t(c)),
    grid AS (SELECT catid, newest FROM cats, range(0, {OFFSET_STOP} + 1, {OFFSET_STEP}) AS g(newest)),
    st AS (SELECT match_id, newest,
                  bool_or(CASE WHEN reason IS NULL THEN json_array_length(body, '$.items') > 0 ELSE false END) AS has_ok,
                  bool_or(CASE WHEN reason IS NULL THEN json_array_length(body, '$.items') = 0 ELSE false END) AS has_empty,
                  count(*) AS n_fetches
           FROM ({CLASSIFIED_PAGES_SQL}) GROUP BY match_id, newest)
    SELECT grid.catid, grid.newest,
           CASE WHEN has_ok THEN 'ok' WHEN has_empty THEN 'empty' WHEN n_fetches > 0 THEN 'failed' ELSE 'missing' END AS status,
           coalesce(n_fetches, 0) AS n_fetches
    FROM grid LEFT JOIN st ON st.match_id = grid.catid AND st.newest = grid.newest
"""
CRAWL_STATUS_SUMMARY_SQL = f"""
    SELECT catid, count(*) FILTER (WHERE status = 'ok') AS n_ok, count(*) FILTER (WHERE status = 'empty') AS n_empty,
           count(*) FILTER (WHERE status = 'failed') AS n_failed, count(*) FILTER (WHERE status = 'missing') AS n_missing,
           sum(n_fetches) AS n_fetches, min(newest) FILTER (WHERE status IN ('failed', 'missing')) AS first_gap
    FROM ({PAGE_COVERAGE_SQL}) GROUP BY catid
"""


# ----------------------------------------------------------------- shared inputs

def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.classify_search_pages(read_table(spark, tables_dir, "search_responses"))


def _keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.item_keys(_pages(spark, tables_dir))


def _details(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_root(spark)  # the latest detail per item is checkpointed there
    return read_table(spark, tables_dir, "detail_responses")


def _items(spark: SparkSession, tables_dir: str, *fields: str, items_table: str | None = None) -> DataFrame:
    """The item table with the given fields, or all: one row per (topic, itemid, shopid) with a usable detail.

    Built from the responses, or read from ``items_table`` when a job has
    already written it (``items_from_details``), so many reports need not
    parse the responses again.
    """
    if items_table:
        return read_item_table(spark, items_table)
    return C.items_from(_keys(spark, tables_dir), C.latest_usable_details(_details(spark, tables_dir), [*fields]))


def _items_one(spark: SparkSession, tables_dir: str, *fields: str, items_table: str | None = None) -> DataFrame:
    """The item table reduced to one row per (itemid, shopid); every copy carries the same detail fields."""
    if items_table:
        return read_item_table(spark, items_table).drop("topic").dropDuplicates(["itemid", "shopid"])
    return C.items_by_key(_keys(spark, tables_dir), C.latest_usable_details(_details(spark, tables_dir), [*fields]))


# ------------------------------------------------------------------ crawl jobs

def item_keys_from_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed (itemid, shopid) keys of every good search page; rejected pages are quarantined with a reason."""
    listed = split_outcomes(C.page_outcomes(_pages(spark, tables_dir)), run_dir(spark, "item_keys"))
    return listed.select("match_id", "newest", "fetched_at", "position", "itemid", "shopid")


def items_from_details(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the typed item table, partitioned by listing category, and return it as written.

    The table goes to ``<out_dir>/items`` and the detail responses as read, the
    unusable ones with their reason, to a new ``<out_dir>/details-<run>`` (a
    fresh folder of the work area when ``out_dir`` is not given).  The table is written with
    dynamic partition overwrite, so rebuilding a category replaces only that
    category's folder.
    """
    out = out_dir or run_dir(spark, "items")
    details = _details(spark, tables_dir)
    usable = split_outcomes(C.detail_outcomes(details), os.path.join(out, f"details-{uuid.uuid4().hex[:12]}"))
    table = os.path.join(out, "items")
    write_item_table(C.items_from(_keys(spark, tables_dir), C.latest_usable_details(details, rows=usable)), table)
    return read_item_table(spark, table)


def write_item_table(items: DataFrame, path: str) -> None:
    """Write items as Parquet partitioned by topic, replacing only the topics present.

    The rebalance hint groups rows of a topic into few files while letting
    adaptive execution split a topic that holds a large share of the items
    over several tasks.
    """
    (items.hint("rebalance", "topic").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic").parquet(path))


def read_item_table(spark: SparkSession, path: str) -> DataFrame:
    """Read an item table written by ``write_item_table``; topic stays text."""
    return spark.read.schema(item_schema()).parquet(path).select(*C.ITEM_COLUMNS)


def items_to_category_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write items as headed CSV, one folder per category, and read them back with the declared schema."""
    path = os.path.join(run_dir(spark, "items_csv"), "items")
    csvio.write_csv(_items(spark, tables_dir), path, partition_by=["topic"], replace_partitions_only=True)
    return csvio.read_csv(spark, path, item_schema()).select(*C.ITEM_COLUMNS)


def item_json(items: DataFrame) -> DataFrame:
    """Each item row as strict JSON text: nulls as null, integers as integers, times in UTC ISO-8601."""
    opts = {"ignoreNullFields": "false", "timestampFormat": csvio.TIMESTAMP_FORMAT, "timeZone": "UTC"}
    return items.select(F.to_json(F.struct(*[F.col(c) for c in items.columns]), opts).alias("value"))


def items_to_json_topic(spark: SparkSession, tables_dir: str, topic: str = "catalog-items") -> DataFrame:
    """Publish one unkeyed JSON message per item row, then read the messages back decoded."""
    path = os.path.join(run_dir(spark, "items_topic"), "records")
    publish(item_json(_items(spark, tables_dir)), path, topic, key=None, value="value")
    msgs = read_records(spark, path).select(F.col("value").cast("string").alias("value"))
    parsed = F.from_json("value", "topic string, itemid bigint, shopid bigint")
    return msgs.select(parsed.alias("j"), "value").select("j.topic", "j.itemid", "j.shopid", "value")


def project_item_attributes(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Exactly the named item attributes, in order; a name that is not a column fails the job."""
    items = _items(spark, tables_dir)
    wanted = list(names or ITEM_ATTRIBUTES)
    missing = [n for n in wanted if n not in items.columns]
    if missing:
        raise ValueError(f"item attributes not found: {', '.join(missing)}")
    return items.select(*wanted)


def page_statuses(pages: DataFrame) -> DataFrame:
    """Per (match_id, newest): whether some good page had items, was empty, or any row exists; fetch count."""
    return pages.groupBy("match_id", "newest").agg(
        F.max(F.when(F.col("reason").isNull() & (F.size("items") > 0), 1).otherwise(0)).alias("has_ok"),
        F.max(F.when(F.col("reason").isNull() & (F.size("items") == 0), 1).otherwise(0)).alias("has_empty"),
        F.count(F.lit(1)).alias("n_fetches"),
    )


def coverage(categories: DataFrame, pages: DataFrame) -> DataFrame:
    """Status of every (category, offset 0..7980 by 60): ok, empty, failed or missing."""
    grid = categories.select("catid").distinct().select(
        "catid", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(OFFSET_STOP).cast("bigint"), F.lit(OFFSET_STEP).cast("bigint"))).alias("newest")
    )
    st = page_statuses(pages).withColumnRenamed("match_id", "catid")
    j = grid.join(st, ["catid", "newest"], "left")
    status = (F.when(F.col("has_ok") == 1, "ok").when(F.col("has_empty") == 1, "empty")
              .when(F.col("n_fetches") > 0, "failed").otherwise("missing"))
    return j.select("catid", "newest", status.alias("status"),
                    F.coalesce("n_fetches", F.lit(0)).cast("bigint").alias("n_fetches"))


def page_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl status of every category of the latest list at every offset."""
    cats = CAT.categories_from_latest(read_table(spark, tables_dir, "category_responses"))
    return coverage(cats, _pages(spark, tables_dir))


def crawl_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: offsets read, empty, failed, missing; fetches; first gap."""
    cov = page_coverage(spark, tables_dir)
    n = lambda s: F.count(F.when(F.col("status") == s, 1)).cast("bigint")
    return cov.groupBy("catid").agg(
        n("ok").alias("n_ok"), n("empty").alias("n_empty"), n("failed").alias("n_failed"),
        n("missing").alias("n_missing"), F.sum("n_fetches").cast("bigint").alias("n_fetches"),
        F.min(F.when(F.col("status").isin("failed", "missing"), F.col("newest"))).cast("bigint").alias("first_gap"),
    )


def repeated_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items listed on more than one page or under more than one category."""
    return A.repeated_listings(_keys(spark, tables_dir))


def items_missing_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed items with no usable detail, with detail row count and last HTTP status."""
    details = _details(spark, tables_dir)
    return A.missing_details(_keys(spark, tables_dir), details, C.usable_details(details))


def crawl_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected search pages and detail responses by source and reason, with HTTP error counts."""
    pages = _pages(spark, tables_dir).filter(F.col("reason").isNotNull()).select(
        F.lit("search").alias("source"), "reason", "http_status")
    dets = C.classify_details(_details(spark, tables_dir)).filter(F.col("reason").isNotNull()).select(
        F.lit("detail").alias("source"), "reason", "http_status")
    both = pages.unionByName(dets)
    return both.groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("http_status").isNotNull() & (F.col("http_status") != 200), 1)).alias("n_http_error"),
    )


def daily_crawl_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and endpoint: responses, usable responses and the usable share."""
    cat = CAT.classify_category_responses(read_table(spark, tables_dir, "category_responses")).select(
        F.lit("category").alias("endpoint"), "fetched_at", F.col("reason").isNull().alias("ok"))
    sea = _pages(spark, tables_dir).select(
        F.lit("search").alias("endpoint"), "fetched_at", F.col("reason").isNull().alias("ok"))
    det = C.classify_details(_details(spark, tables_dir)).select(
        F.lit("detail").alias("endpoint"), "fetched_at", F.col("reason").isNull().alias("ok"))
    rows = cat.unionByName(sea).unionByName(det)
    g = rows.groupBy("endpoint", utc_day(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("ok"), 1)).alias("n_usable"))
    return g.withColumn("usable_share", F.col("n_usable").cast("double") / F.col("n_rows").cast("double"))


def item_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch at which an item's price changed from its previous fetch."""
    return A.price_changes(C.prices_per_fetch(_details(spark, tables_dir)))


def trending_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Units sold between first and latest usable fetch, top k per listing category."""
    return A.trending(C.one_per_fetch(_details(spark, tables_dir), "historical_sold"), C.listed_topics(_keys(spark, tables_dir)), k)


SNAPSHOT_FIELDS = ["name", "price", "price_before_discount", "discount", "historical_sold",
                   "liked_count", "cmt_count", "shop_location"]


def upsert_item_snapshots(spark: SparkSession, tables_dir: str, cut: str = "2026-11-16T00:00:00Z") -> DataFrame:
    """Merge the details fetched at or after ``cut`` into the snapshot of those before it.

    The old snapshot is written first and left unchanged; the merge is
    written as a new snapshot next to it and returned as read back.
    """
    details = _details(spark, tables_dir)
    at = F.to_timestamp(F.lit(cut))
    keys, fields = ["itemid", "shopid"], SNAPSHOT_FIELDS + ["fetched_at"]
    old = C.latest_per_key(details.filter(F.col("fetched_at") < at), keys, fields)
    new = C.latest_per_key(details.filter(F.col("fetched_at") >= at), keys, fields)
    base = run_dir(spark, "item_snapshots")
    old_path, new_path = os.path.join(base, "snapshot=0"), os.path.join(base, "snapshot=1")
    old.write.mode("overwrite").parquet(old_path)
    merged = A.merge_snapshots(spark.read.parquet(old_path), new, keys, SNAPSHOT_FIELDS)
    merged.write.mode("overwrite").parquet(new_path)
    return spark.read.parquet(new_path).select(*keys, *SNAPSHOT_FIELDS, "fetched_at")


# --------------------------------------------------------------------- reports

def best_sellers(spark: SparkSession, tables_dir: str, k: int = 10, items_table: str | None = None) -> DataFrame:
    """Top k items by units sold per category."""
    return A.best_sellers(_items(spark, tables_dir, "historical_sold", items_table=items_table), k)


def top_revenue(spark: SparkSession, tables_dir: str, k: int = 10, items_table: str | None = None) -> DataFrame:
    """Top k items by estimated revenue per category, with the category total."""
    return A.top_revenue(_items(spark, tables_dir, "price", "historical_sold", items_table=items_table), k)


def top_discounts(spark: SparkSession, tables_dir: str, k: int = 10, items_table: str | None = None) -> DataFrame:
    """Top k items by discount rate per category."""
    return A.top_discounts(_items(spark, tables_dir, "price", "price_before_discount", items_table=items_table), k)


def product_ratings(spark: SparkSession, tables_dir: str, items_table: str | None = None) -> DataFrame:
    """Star rating and number of ratings of every product."""
    return A.product_ratings(_items_one(spark, tables_dir, "item_rating", items_table=items_table))


def sales_by_location(spark: SparkSession, tables_dir: str, items_table: str | None = None) -> DataFrame:
    """Units sold and products per shop location."""
    return A.sales_by_location(_items_one(spark, tables_dir, "shop_location", "historical_sold", items_table=items_table))


def category_engagement(spark: SparkSession, tables_dir: str, items_table: str | None = None) -> DataFrame:
    """Categories ranked by likes plus comments."""
    return A.category_engagement(_items(spark, tables_dir, "liked_count", "cmt_count", items_table=items_table))


def engagement_by_item_type(spark: SparkSession, tables_dir: str, items_table: str | None = None) -> DataFrame:
    """Item types ranked by likes plus comments."""
    return A.engagement_by_item_type(_items_one(spark, tables_dir, "item_type", "liked_count", "cmt_count", items_table=items_table))


def shop_summary(spark: SparkSession, tables_dir: str, items_table: str | None = None) -> DataFrame:
    """Products, units, revenue, rated products and categories of every shop.

    Both inputs come from one item table (every copy of an item carries the
    same detail fields), so the responses are parsed once.
    """
    items = _items(spark, tables_dir, "price", "historical_sold", "item_rating", items_table=items_table)
    return A.shop_summary(items, items.drop("topic").dropDuplicates(["itemid", "shopid"]))


def rating_histogram_by_category(spark: SparkSession, tables_dir: str, items_table: str | None = None) -> DataFrame:
    """Ratings per star level within each category."""
    return A.rating_histogram_by_category(_items(spark, tables_dir, "item_rating", items_table=items_table))


def shop_voucher_summary(spark: SparkSession, tables_dir: str, items_table: str | None = None) -> DataFrame:
    """Vouchers each shop offers on its items' current details."""
    return A.shop_voucher_summary(_items_one(spark, tables_dir, "shop_vouchers", "fetched_at", items_table=items_table))


def sales_by_subcategory(spark: SparkSession, tables_dir: str, items_table: str | None = None) -> DataFrame:
    """Units, products and revenue per second-level category."""
    return A.sales_by_subcategory(_items_one(spark, tables_dir, "categories", "price", "historical_sold", items_table=items_table))


def location_category_rollup(spark: SparkSession, tables_dir: str, items_table: str | None = None) -> DataFrame:
    """Units by category and location with category subtotals and a grand total."""
    return A.location_category_rollup(_items(spark, tables_dir, "shop_location", "historical_sold", items_table=items_table))


def discount_consistency(spark: SparkSession, tables_dir: str, items_table: str | None = None) -> DataFrame:
    """Products whose discount text disagrees with their prices."""
    return A.discount_consistency(_items_one(spark, tables_dir, "discount", "price", "price_before_discount", items_table=items_table))


def approx_price_quantiles(spark: SparkSession, tables_dir: str, items_table: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile price per category."""
    return A.price_quantiles(_items(spark, tables_dir, "price", items_table=items_table))


def approx_top_shops(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Shops with the most listings across search pages."""
    return A.top_listed_shops(_keys(spark, tables_dir), k)


def item_name_search(spark: SparkSession, tables_dir: str, q: str = "wireless charger", k: int = 10, items_table: str | None = None) -> DataFrame:
    """The k products whose names best match ``q`` by BM25 (NFC, case-insensitive)."""
    qt = query_tokens(q, normalize=True)
    items = _items_one(spark, tables_dir, "name", items_table=items_table).select("itemid", "shopid", "name")
    hits = bm25_hits(items.withColumn("tok", tokens(F.col("name"), normalize=True)), {"tok": 1.0}, qt)
    return top_hits(hits, k, tie=("itemid", "shopid")).select("rank", "itemid", "shopid", "name", "score")


def category_sales_rollup(spark: SparkSession, tables_dir: str, items_table: str | None = None) -> DataFrame:
    """Items, units and revenue at every node of the category tree of the latest list."""
    return A.category_sales_rollup(_items_one(spark, tables_dir, "categories", "price", "historical_sold", items_table=items_table), category_tree(spark, tables_dir))


def shop_price_dispersion(spark: SparkSession, tables_dir: str, items_table: str | None = None) -> DataFrame:
    """Spread of each shop's current prices within each category, against the category median."""
    return A.shop_price_dispersion(_items(spark, tables_dir, "price", items_table=items_table))


def voucher_reach(spark: SparkSession, tables_dir: str, items_table: str | None = None) -> DataFrame:
    """Items, categories, units and revenue covered by each shop voucher."""
    return A.voucher_reach(_items(spark, tables_dir, "shop_vouchers", "price", "historical_sold", items_table=items_table))


# Field weights of the product text search: a name match counts double.
TEXT_SEARCH_WEIGHTS = {"name_tok": 2.0, "desc_tok": 1.0}


def item_text_search(spark: SparkSession, tables_dir: str, q: str = "wireless charger", k: int = 10) -> DataFrame:
    """The k products best matching ``q`` over name and full description, 2 x BM25(name) + BM25(description).

    Both fields are NFC, lower-cased word tokens of the whole text; a product
    matches when either field shares a token with ``q``.  Ranked by the
    score rounded to 6 places, then itemid, then shopid.
    """
    qt = query_tokens(q, normalize=True)
    listed = _keys(spark, tables_dir).select("itemid", "shopid").distinct()
    latest = C.latest_descriptions(_details(spark, tables_dir))
    docs = latest.join(listed, ["itemid", "shopid"], "left_semi").select(
        "itemid", "shopid", "name",
        tokens(F.col("name"), normalize=True).alias("name_tok"),
        tokens(F.col("description"), normalize=True).alias("desc_tok"),
    )
    hits = bm25_hits(docs, TEXT_SEARCH_WEIGHTS, qt)
    return top_hits(hits, k, tie=("itemid", "shopid")).select("rank", "itemid", "shopid", "name", "score")


def comparable_offers(spark: SparkSession, tables_dir: str, s: float = 0.5, items_table: str | None = None) -> DataFrame:
    """For each product the cheapest one of another shop in its category whose name is similar by ``s``, if that is cheaper."""
    return cheaper_offers(_items(spark, tables_dir, "name", "price", items_table=items_table), s)


def catalog_topic_audit(spark: SparkSession, tables_dir: str, items_table: str | None = None) -> DataFrame:
    """Items that the catalog topic lacks, that only it has, or that it has with another name, price or number sold."""
    keys, fields = ["topic", "itemid", "shopid"], ["name", "price", "historical_sold"]
    crawled = _items(spark, tables_dir, *fields, items_table=items_table).select(*keys, *fields)
    crawled = saved(crawled.withColumn("name", F.nullif("name", F.lit(""))), "crawled-items")
    sent = latest_messages(read_table(spark, tables_dir, "topic_records"), keys, fields)
    sent = saved(sent.withColumn("name", F.nullif("name", F.lit(""))), "sent-items")
    crawled, sent = unequal_buckets(crawled, sent, keys)
    sides = [df.select(*keys, F.struct(*fields).alias(side)) for df, side in ((crawled, "crawl"), (sent, "feed"))]
    both = sides[0].join(sides[1], keys, "full_outer")
    status = F.when(F.col("feed").isNull(), "missing").when(F.col("crawl").isNull(), "extra").otherwise("differs")
    return both.where(~F.col("crawl").eqNullSafe(F.col("feed"))).select(
        *keys, status.alias("status"), F.col("crawl.price").alias("crawl_price"), F.col("feed.price").alias("feed_price"),
        F.col("crawl.historical_sold").alias("crawl_sold"), F.col("feed.historical_sold").alias("feed_sold"),
    )


def listing_details_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search listing with the item details that were valid when its page was fetched."""
    fields = ["name", "price", "price_before_discount", "discount", "historical_sold"]
    details = C.latest_per_key(_details(spark, tables_dir), ["itemid", "shopid", "fetched_at"], fields)
    listings = _keys(spark, tables_dir)
    found = latest_before(details, listings, ["itemid", "shopid"], "fetched_at")
    j = listings.join(found, ["itemid", "shopid", "fetched_at"], "left")
    return j.select("match_id", "newest", "fetched_at", "position", "itemid", "shopid", F.col("valid.fetched_at").alias("detail_at"), *[f"valid.{f}" for f in fields])


def daily_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and revenue per category and day, from the rise of each item's sold counter between fetches."""
    counted = lambda details: C.usable_details(details).where("historical_sold IS NOT NULL")
    fetches = C.latest_per_key(_details(spark, tables_dir), ["itemid", "shopid", "fetched_at"], ["price", "historical_sold"], counted)
    return trends.daily_sales(fetches, C.listed_topics(_keys(spark, tables_dir)))


def category_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price level of each category by day, as a chained index that newly found products don't move."""
    priced = lambda details: C.usable_details(details).where("price > 0").withColumn("day", utc_day(F.col("fetched_at")))
    prices = C.latest_per_key(_details(spark, tables_dir), ["itemid", "shopid", "day"], ["price"], priced)
    return trends.price_index(prices, C.listed_topics(_keys(spark, tables_dir)))


def search_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's rank in its category's search results by day, and its rise since the last day it was listed."""
    return trends.rank_history(_keys(spark, tables_dir), OFFSET_STOP, OFFSET_STEP)
