"""Reports over the item table: best sellers, revenue, discounts, ratings, shops, locations.

Inputs are the item table (one row per listing category, itemid, shopid) or
its reduction to one row per (itemid, shopid).  Top-k per category uses
``row_number`` filtered to ``<= k``, which Spark plans as a WindowGroupLimit
so each task keeps at most k rows per category before the shuffle; totals are
partial aggregates.  Money is exact: DECIMAL(38,0) products of minor units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,0)"


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def top_k_per(df: DataFrame, part: str, order: list[Column], k: int) -> DataFrame:
    """Rows with rank <= k within each ``part`` value; rank 1, 2, 3 without ties."""
    w = Window.partitionBy(part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def rank_all(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rank every row of a small result (one per group) by ``order``.

    Used on aggregates with one row per category or item type, whose size is
    bounded by the dimension, not by the data.
    """
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def best_sellers(items: DataFrame, k: int = 10) -> DataFrame:
    """Most units (historical_sold) per category."""
    df = items.select("topic", "itemid", "shopid", _zero("historical_sold").alias("units"))
    ranked = top_k_per(df, "topic", [F.desc("units"), F.asc("itemid"), F.asc("shopid")], k)
    return ranked.select("topic", F.col("rank").cast("int"), "itemid", "shopid", "units")


def revenue_col() -> Column:
    """price * historical_sold in minor units, exact; a NULL factor counts as 0."""
    return (F.coalesce(F.col("price"), F.lit(0)).cast(MONEY) * _zero("historical_sold").cast(MONEY)).cast(MONEY)


def top_revenue(items: DataFrame, k: int = 10) -> DataFrame:
    """Highest estimated revenue per category, with the category total."""
    df = items.select("topic", "itemid", "shopid", revenue_col().alias("revenue"))
    totals = df.groupBy("topic").agg(F.sum("revenue").cast(MONEY).alias("category_revenue"))
    ranked = top_k_per(df, "topic", [F.desc("revenue"), F.asc("itemid"), F.asc("shopid")], k)
    return ranked.join(totals, "topic").select(
        "topic", F.col("rank").cast("int"), "itemid", "shopid", "revenue", "category_revenue"
    )


def discount_rate_col() -> Column:
    """(list - current) / list as a double; 0 without a positive list price or a current price."""
    pbd, price = F.col("price_before_discount"), F.col("price")
    return F.when((pbd > 0) & price.isNotNull(), (pbd - price).cast("double") / pbd.cast("double")).otherwise(F.lit(0.0))


def top_discounts(items: DataFrame, k: int = 10) -> DataFrame:
    """Largest discount rate per category, ranked on the rate rounded to 6 places."""
    df = items.select("topic", "itemid", "shopid", discount_rate_col().alias("discount_rate"))
    order = [F.desc(F.round("discount_rate", 6)), F.asc("itemid"), F.asc("shopid")]
    return top_k_per(df, "topic", order, k).select(
        "topic", F.col("rank").cast("int"), "itemid", "shopid", "discount_rate"
    )


def n_ratings_col() -> Column:
    """First element of item_rating.rating_count, 0 when anything on the way is NULL."""
    return F.coalesce(F.get(F.col("item_rating.rating_count"), 0), F.lit(0)).cast("bigint")


def product_ratings(items_one: DataFrame) -> DataFrame:
    """Star rating and number of ratings per (itemid, shopid); no stars without ratings."""
    n = n_ratings_col()
    return items_one.select(
        "itemid", "shopid",
        F.when(n > 0, F.col("item_rating.rating_star")).cast("double").alias("rating_star"),
        n.alias("n_ratings"),
    )


def sales_by_location(items_one: DataFrame) -> DataFrame:
    """Units and items per shop_location exactly as written; NULL and '' are separate groups."""
    return items_one.groupBy("shop_location").agg(
        F.sum(_zero("historical_sold")).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("n_items"),
    )


def _engagement(items: DataFrame, group: str) -> DataFrame:
    likes = F.sum(_zero("liked_count")).cast("bigint")
    comments = F.sum(_zero("cmt_count")).cast("bigint")
    return (
        items.groupBy(group)
        .agg(likes.alias("likes"), comments.alias("comments"), F.count(F.lit(1)).alias("n_items"))
        .withColumn("engagement", F.col("likes") + F.col("comments"))
    )


def category_engagement(items: DataFrame) -> DataFrame:
    """Likes plus comments per category, ranked."""
    g = _engagement(items, "topic")
    return rank_all(g, [F.desc("engagement"), F.asc("topic")]).select(
        "topic", "likes", "comments", "engagement", "n_items", F.col("rank").cast("int")
    )


def category_report(items: DataFrame, categories: DataFrame) -> DataFrame:
    """One line per category: its name, totals, and its first item by units, by revenue and by discount rate.

    One aggregation with partial results per task; ties go to the smallest item, then shop.
    """
    first = lambda figure: F.min_by("itemid", F.struct(-figure, "itemid", "shopid"))
    lines = items.groupBy("topic").agg(
        F.count("*").alias("n_items"),
        F.sum(_zero("historical_sold")).alias("units"),
        F.sum(revenue_col()).cast(MONEY).alias("revenue"),
        first(_zero("historical_sold")).alias("best_seller"),
        first(revenue_col()).alias("top_revenue"),
        first(F.round(discount_rate_col(), 6)).alias("top_discount"),
        F.sum(n_ratings_col()).alias("n_ratings"),
        F.sum(_zero("liked_count") + _zero("cmt_count")).alias("engagement"),
    )
    names = categories.groupBy(F.col("catid").cast("string").alias("topic")).agg(F.min_by("display_name", "position").alias("display_name"))
    return lines.join(names, "topic", "left").select("topic", "display_name", *lines.columns[1:])


def engagement_by_item_type(items_one: DataFrame) -> DataFrame:
    """Likes plus comments per item_type (NULL its own group, ranked last among ties)."""
    g = _engagement(items_one, "item_type")
    return rank_all(g, [F.desc("engagement"), F.asc_nulls_last("item_type")]).select(
        "item_type", "likes", "comments", "engagement", "n_items", F.col("rank").cast("int")
    )


def shop_summary(items: DataFrame, items_one: DataFrame) -> DataFrame:
    """Per shop: items, units, exact revenue, rated items, and categories listed under.

    Both aggregates are partial, so a shop holding a large share of the rows
    is reduced map-side before its single reducer sees it.
    """
    per_item = items_one.groupBy("shopid").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(_zero("historical_sold")).cast("bigint").alias("units"),
        F.sum(revenue_col()).cast(MONEY).alias("revenue"),
        F.count(F.when(n_ratings_col() > 0, 1)).alias("n_rated"),
    )
    topics = items.select("shopid", "topic").distinct().groupBy("shopid").agg(F.count(F.lit(1)).alias("n_topics"))
    return per_item.join(topics, "shopid", "left").select(
        "shopid", "n_items", "units", "revenue", "n_rated",
        F.coalesce("n_topics", F.lit(0)).cast("bigint").alias("n_topics"),
    )


def rating_histogram_by_category(items: DataFrame) -> DataFrame:
    """Ratings per star level 1..5 per category; five rows per category even when all are 0."""
    counts = F.col("item_rating.rating_count")
    sums = [F.sum(F.coalesce(F.get(counts, s), F.lit(0))).cast("bigint").alias(f"s{s}") for s in range(1, 6)]
    per_topic = items.groupBy("topic").agg(*sums)
    stacked = per_topic.select(
        "topic",
        F.explode(F.array(*[F.struct(F.lit(s).alias("stars"), F.col(f"s{s}").alias("n_ratings")) for s in range(1, 6)])).alias("h"),
    )
    return stacked.select("topic", F.col("h.stars").cast("int").alias("stars"), F.col("h.n_ratings").alias("n_ratings"))


def shop_voucher_summary(items_one: DataFrame) -> DataFrame:
    """Vouchers per shop: fields from the most recently fetched item carrying it, and how many items do."""
    v = items_one.select(
        "shopid", "itemid", "fetched_at", F.explode("shop_vouchers").alias("v")
    ).filter(F.col("v.promotionid").isNotNull())
    order = F.struct(F.col("fetched_at"), (-F.col("itemid")).alias("neg_itemid"),
                     F.col("v.voucher_code"), F.col("v.discount_value"), F.col("v.min_spend"))
    return v.groupBy("shopid", F.col("v.promotionid").alias("promotionid")).agg(
        F.max_by(F.col("v"), order).alias("best"),
        F.count_distinct("itemid").alias("n_items"),
    ).select(
        "shopid", "promotionid", "best.voucher_code", "best.discount_value", "best.min_spend", "n_items"
    )


def sales_by_subcategory(items_one: DataFrame) -> DataFrame:
    """Units, items and exact revenue per second-level category of each item's own path."""
    sub = F.get(F.col("categories"), 1)
    df = items_one.select(
        sub.getField("catid").alias("catid"),
        F.when(sub.getField("catid").isNotNull(), sub.getField("display_name")).alias("display_name"),
        _zero("historical_sold").alias("units"),
        revenue_col().alias("revenue"),
    )
    names = (
        df.filter(F.col("catid").isNotNull())
        .groupBy("catid", "display_name").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("catid")
        .agg(F.min_by("display_name", F.struct((-F.col("n")).alias("neg_n"), F.col("display_name"))).alias("display_name"))
    )
    totals = df.groupBy("catid").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    return totals.join(names, totals["catid"].eqNullSafe(names["catid"]), "left").select(
        totals["catid"], names["display_name"], "n_items", "units", "revenue"
    )


def location_category_rollup(items: DataFrame) -> DataFrame:
    """Units and items per (category, location), per category and overall, as one ROLLUP."""
    g = items.rollup("topic", "shop_location").agg(
        F.sum(_zero("historical_sold")).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("n_items"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return g.select(level.cast("int").alias("level"), "topic", "shop_location", "units", "n_items")


def discount_consistency(items_one: DataFrame) -> DataFrame:
    """Items whose discount text disagrees with list and current price by more than 1 point."""
    stated = F.when(F.col("discount").rlike(r"\A[0-9]+%\z"),
                    F.regexp_extract("discount", r"\A([0-9]+)%\z", 1).try_cast("int"))
    pbd, price = F.col("price_before_discount"), F.col("price")
    # Half up in whole numbers: a decimal quotient is cut to a few places first, which can lift 11.4999999 to 11.5.
    whole = pbd.cast("decimal(20,0)")
    off = whole - price.cast("decimal(20,0)")
    doubled = F.abs(off) * 200 + whole
    rounded = (doubled - doubled % (whole * 2)) / (whole * 2) * F.signum(off).cast("int")
    implied = F.when((pbd > 0) & price.isNotNull(), rounded.try_cast("int"))
    df = items_one.select("itemid", "shopid", "discount", stated.alias("stated_pct"),
                          implied.alias("implied_pct"), "price", "price_before_discount")
    s, i = F.col("stated_pct"), F.col("implied_pct")
    flag = (s.isNotNull() & i.isNotNull() & (F.abs(s - i) > 1)) | (s.isNotNull() & i.isNull())
    return df.filter(flag)


def with_previous(fetches: DataFrame, field: str) -> DataFrame:
    """``fetches`` with ``previous``: what ``field`` was at the item's fetch before; null at its first.

    ``fetches`` holds one row per (itemid, shopid, fetched_at), with ``field``
    never null.  To keep an item fetched very often from landing in one task,
    fetches are cut into UTC days: a lag inside each day, and for a day's first
    fetch the last value of the item's previous day with fetches (a window over
    one row per day).
    """
    key = ["itemid", "shopid"]
    one = fetches.withColumn("_day", F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000)))
    in_day = Window.partitionBy(*key, "_day").orderBy("fetched_at")
    one = one.withColumn("_in_day", F.lag(field).over(in_day))
    days = one.groupBy(*key, "_day").agg(F.max_by(field, "fetched_at").alias("_last"))
    days = days.withColumn("_day_before", F.lag("_last").over(Window.partitionBy(*key).orderBy("_day")))
    j = one.join(days.select(*key, "_day", "_day_before"), [*key, "_day"], "left")
    return j.withColumn("previous", F.coalesce("_in_day", "_day_before")).select(*fetches.columns, "previous")


def price_changes(prices: DataFrame) -> DataFrame:
    """Every fetch whose price differs from the item's previous fetch, with the change in percent.

    ``prices`` holds one row per (itemid, shopid, fetched_at), with a price.
    """
    changed = with_previous(prices, "price").withColumnRenamed("previous", "old_price").filter("old_price != price")
    pct = F.when(F.col("old_price") != 0,
                 (F.col("price") - F.col("old_price")).cast("double") * 100.0 / F.col("old_price").cast("double"))
    return changed.select("itemid", "shopid", "fetched_at", "old_price",
                          F.col("price").alias("new_price"), pct.alias("change_pct"))


def trending(sold: DataFrame, listed: DataFrame, k: int = 10) -> DataFrame:
    """Units sold between each item's first and latest fetch, top k per listing category.

    ``sold`` holds one row per (itemid, shopid, fetched_at), with historical_sold.
    """
    fetch = F.struct("fetched_at", "historical_sold")
    span = sold.groupBy("itemid", "shopid").agg(F.min(fetch).alias("first"), F.max(fetch).alias("last"))
    growth = (F.coalesce(F.col("last.historical_sold"), F.lit(0))
              - F.coalesce(F.col("first.historical_sold"), F.lit(0))).cast("bigint")
    per_item = span.select("itemid", "shopid", growth.alias("growth"),
                           F.col("first.fetched_at").alias("first_at"), F.col("last.fetched_at").alias("last_at"))
    df = listed.join(per_item, ["itemid", "shopid"], "inner")
    ranked = top_k_per(df, "topic", [F.desc("growth"), F.asc("itemid"), F.asc("shopid")], k)
    return ranked.select("topic", F.col("rank").cast("int"), "itemid", "shopid", "growth", "first_at", "last_at")


def price_quantiles(items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of price per category.

    ``percentile_approx`` merges bounded summaries map-side; with accuracy A
    the rank error is at most n / A, and a category with fewer than A items
    is answered exactly.
    """
    df = items.filter(F.col("price").isNotNull())
    return df.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("q"),
    ).select("topic", "n_items", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))


def top_listed_shops(keys: DataFrame, k: int = 10) -> DataFrame:
    """Shops with the most listings across search pages.

    A partial count per shop is cheaper than any sketch here and exact; only
    the final top k is ordered (TakeOrderedAndProject keeps k rows per task).
    """
    counts = keys.groupBy("shopid").agg(F.count(F.lit(1)).alias("listings_est"))
    return counts.orderBy(F.desc("listings_est"), F.asc("shopid")).limit(k)


def repeated_listings(keys: DataFrame) -> DataFrame:
    """Items listed on more than one page or under more than one category."""
    g = keys.groupBy("itemid", "shopid").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_distinct("match_id", "newest").alias("n_pages"),
        F.count_distinct("match_id").alias("n_categories"),
    )
    return g.filter((F.col("n_pages") > 1) | (F.col("n_categories") > 1))


def missing_details(keys: DataFrame, details: DataFrame, usable: DataFrame) -> DataFrame:
    """Listed items without a usable detail response, with what the detail crawl returned."""
    listed = keys.groupBy("itemid", "shopid").agg(F.count(F.lit(1)).alias("n_listings"))
    have = usable.select("itemid", "shopid").distinct()
    missing = listed.join(have, ["itemid", "shopid"], "left_anti")
    fetched = details.groupBy("itemid", "shopid").agg(
        F.count(F.lit(1)).alias("n_detail_rows"),
        F.max_by("http_status", F.struct("fetched_at", "http_status")).alias("last_status"),
    )
    return missing.join(fetched, ["itemid", "shopid"], "left").select(
        "itemid", "shopid", "n_listings",
        F.coalesce("n_detail_rows", F.lit(0)).cast("bigint").alias("n_detail_rows"),
        F.col("last_status").cast("int").alias("last_status"),
    )


def merge_snapshots(old: DataFrame, new: DataFrame, keys: list[str], fields: list[str],
                    replaced: tuple[str, ...] = ("fetched_at",)) -> DataFrame:
    """Upsert ``new`` into ``old``: a key in new takes new's non-NULL ``fields``, else old's.

    The ``replaced`` columns are new's when new has the key, NULL or not.
    Index documents merge with keys ``_index`` and ``_id`` and ``_source``
    replaced.  Both inputs hold one row per key.  One full outer join on the
    keys; merging the same ``new`` again gives the same result.
    """
    cols = [*fields, *replaced]
    o = old.select(*keys, *[F.col(c).alias(f"o_{c}") for c in cols])
    n = new.select(*keys, *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("n_present"))
    out = [F.coalesce(F.col(f"n_{f}"), F.col(f"o_{f}")).alias(f) for f in fields]
    out += [F.when(F.col("n_present"), F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c) for c in replaced]
    return o.join(n, keys, "full_outer").select(*keys, *out)


def category_sales_rollup(items_one: DataFrame, tree: DataFrame) -> DataFrame:
    """Items, units and exact revenue at every category of the tree, each item counted once per node.

    An item belongs to the categories listed on it and to every ancestor of
    those in the resolved tree (``tree``: catid, path).  The tree is a small
    dimension, so the join is one Spark may broadcast; items are exploded to
    at most (listed categories x depth) rows, de-duplicated per (item, node)
    and summed with partial aggregation.
    """
    listed = items_one.select(
        "itemid", "shopid", _zero("historical_sold").alias("units"), revenue_col().alias("revenue"),
        F.explode("categories.catid").alias("catid"),
    ).filter(F.col("catid").isNotNull())
    with_path = listed.join(tree.select("catid", "path"), "catid", "left")
    nodes = with_path.select(
        "itemid", "shopid", "units", "revenue",
        F.explode(F.coalesce(F.col("path"), F.array("catid"))).alias("node"),
    ).dropDuplicates(["itemid", "shopid", "node"])
    return nodes.groupBy(F.col("node").alias("catid")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )


def shop_price_dispersion(items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category and shop: item count and the spread of current prices, against the category's median.

    Quartiles come from ``percentile_approx``, whose summaries have a fixed
    size, so a shop holding a large share of a category never gathers its
    prices in one place; below ``accuracy`` items per group the answer is
    exact (the element at rank ceil(p * n)).
    """
    priced = items.filter(F.col("price").isNotNull())
    per_shop = priced.groupBy("topic", "shopid").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.min("price").alias("min_price"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.max("price").alias("max_price"),
    )
    per_topic = priced.groupBy("topic").agg(
        F.percentile_approx("price", 0.5, accuracy).alias("category_median")
    )
    return per_shop.join(per_topic, "topic").select(
        "topic", "shopid", "n_items", "min_price",
        F.col("q")[0].cast("bigint").alias("p25"), F.col("q")[1].cast("bigint").alias("p50"),
        F.col("q")[2].cast("bigint").alias("p75"), "max_price",
        F.col("category_median").cast("bigint").alias("category_median"),
        (F.col("q")[1].cast("double") / F.col("category_median").cast("double")).alias("median_vs_category"),
    )


def voucher_reach(items: DataFrame) -> DataFrame:
    """Per shop voucher: how many items carry it, in how many categories, and their units and revenue.

    ``items`` is the item table (one row per category listing); an item is
    counted once per voucher however many categories list it.
    """
    v = items.select(
        "topic", "itemid", "shopid", _zero("historical_sold").alias("units"), revenue_col().alias("revenue"),
        F.explode(F.array_distinct("shop_vouchers.promotionid")).alias("promotionid"),
    ).filter(F.col("promotionid").isNotNull())
    per_item = v.groupBy("shopid", "promotionid", "itemid").agg(
        F.first("units").alias("units"), F.first("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("n_listings"),
    )
    topics = v.select("shopid", "promotionid", "topic").distinct().groupBy("shopid", "promotionid").agg(
        F.count(F.lit(1)).alias("n_topics")
    )
    reach = per_item.groupBy("shopid", "promotionid").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    return reach.join(topics, ["shopid", "promotionid"]).select(
        "shopid", "promotionid", "n_items", "n_topics", "units", "revenue"
    )
