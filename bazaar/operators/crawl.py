"""Search pages and item details of the catalog crawl.

A search page (``search_responses``) lists up to 60 ``(itemid, shopid)``
keys of one category at one offset.  A detail response
(``detail_responses``) holds one item's current state.  Both are checked
strictly: a page is used whole or rejected whole, a detail response is used
or rejected on its own.  All parsing is built-in VARIANT expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.json import is_object, json_long, json_text, vtype, with_parsed
from bazaar.plans.workspace import saved

ITEM_RATING_TYPE = "struct<rating_star:double,rating_count:array<bigint>>"
SHOP_VOUCHERS_TYPE = (
    "array<struct<promotionid:bigint,voucher_code:string,discount_value:bigint,min_spend:bigint>>"
)
CATEGORIES_TYPE = "array<struct<catid:bigint,display_name:string>>"

# Item columns in the order of the item table; topic, the category an item
# was listed under, comes first and fetched_at of the detail used comes last.
ITEM_COLUMNS = [
    "topic", "itemid", "shopid", "name", "price", "price_before_discount", "discount",
    "historical_sold", "sold", "global_sold", "item_status", "item_rating", "liked_count",
    "cmt_count", "item_type", "shop_location", "shop_vouchers", "categories", "fetched_at",
]
DETAIL_FIELDS = [c for c in ITEM_COLUMNS if c not in ("topic", "itemid", "shopid", "fetched_at")]
_LONG_FIELDS = ["price", "price_before_discount", "historical_sold", "sold", "global_sold",
                "liked_count", "cmt_count", "item_type"]
_TEXT_FIELDS = ["name", "discount", "item_status", "shop_location"]


# ---------------------------------------------------------------- search pages

def _element_ok(e: Column) -> Column:
    return (
        is_object(e, "$.item_basic")
        & (vtype(e, "$.item_basic.itemid") == "BIGINT")
        & (vtype(e, "$.item_basic.shopid") == "BIGINT")
    )


def classify_search_pages(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body), ``items`` (ARRAY<VARIANT>) and ``reason``.

    ``reason`` is NULL for a good page, else the first failing rule:
    ``no_response`` (NULL body), ``invalid_json`` (not strict JSON with an
    object at the top), ``no_items`` (items absent, null or not an array),
    ``bad_element`` (an element without an object ``item_basic`` holding JSON
    integers ``itemid`` and ``shopid``).  The page is used or rejected as a whole.
    """
    items = F.try_variant_get(F.col("doc"), "$.items", "array<variant>")
    classified = with_parsed(pages, "doc", "body").withColumn("items", items)
    reason = (
        F.when(F.col("body").isNull(), F.lit("no_response"))
        .when(F.col("doc").isNull() | ~is_object(F.col("doc")), F.lit("invalid_json"))
        .when(F.col("items").isNull(), F.lit("no_items"))
        .when(~F.forall("items", _element_ok), F.lit("bad_element"))
    )
    return classified.withColumn("reason", reason)


def item_keys(classified_pages: DataFrame) -> DataFrame:
    """One row per element of every good page, repeats kept.

    Columns: match_id, newest, fetched_at, position (0-based), itemid, shopid.
    """
    good = classified_pages.filter(F.col("reason").isNull())
    return (
        good.select("match_id", "newest", "fetched_at", F.posexplode("items").alias("position", "e"))
        .select(
            "match_id", "newest", "fetched_at",
            F.col("position").cast("int").alias("position"),
            F.variant_get("e", "$.item_basic.itemid", "bigint").alias("itemid"),
            F.variant_get("e", "$.item_basic.shopid", "bigint").alias("shopid"),
        )
    )


def page_outcomes(classified_pages: DataFrame) -> DataFrame:
    """Both outcomes of reading the pages, from one parse, told apart by ``rejected``.

    A good page gives one row per listed item, as ``item_keys``; a rejected
    one gives one row with its http_status, reason and raw body.
    """
    good = F.col("reason").isNull()
    listed = classified_pages.select(
        "match_id", "newest", "fetched_at", "http_status", "reason", F.when(~good, F.col("body")).alias("body"),
        F.posexplode_outer(F.when(good, F.col("items"))).alias("position", "e"),
    ).filter(F.col("reason").isNotNull() | F.col("position").isNotNull())
    return listed.select(
        "match_id", "newest", "fetched_at", F.col("position").cast("int").alias("position"),
        F.variant_get("e", "$.item_basic.itemid", "bigint").alias("itemid"),
        F.variant_get("e", "$.item_basic.shopid", "bigint").alias("shopid"),
        "http_status", "reason", "body", F.col("reason").isNotNull().alias("rejected"),
    )


def listed_topics(keys: DataFrame) -> DataFrame:
    """Distinct (topic, itemid, shopid): topic is the listing category as decimal text."""
    return keys.select(
        F.col("match_id").cast("string").alias("topic"), "itemid", "shopid"
    ).distinct()


# ------------------------------------------------------------- detail responses

def classify_details(details: DataFrame) -> DataFrame:
    """Add ``doc`` and ``reason`` to detail responses.

    ``reason`` is NULL for a usable row, else ``no_response`` (NULL body),
    ``invalid_json`` (not strict JSON with an object at the top) or
    ``no_data`` (``data`` absent, null or not an object).
    """
    d = with_parsed(details, "doc", "body")
    reason = (
        F.when(F.col("body").isNull(), F.lit("no_response"))
        .when(F.col("doc").isNull() | ~is_object(F.col("doc")), F.lit("invalid_json"))
        .when(~is_object(F.col("doc"), "$.data"), F.lit("no_data"))
    )
    return d.withColumn("reason", reason)


def typed_detail_fields(doc: Column) -> list[Column]:
    """The item fields of a usable detail body, typed.

    Text fields keep their text exactly (absent or null give NULL).  Counter
    and price fields are BIGINT; a string of decimal digits counts as its
    number, anything else is NULL.  Nested fields are cast to their struct
    and array types, ignoring extra fields.
    """
    cols: dict[str, Column] = {}
    for f in _TEXT_FIELDS:
        cols[f] = F.try_variant_get(doc, f"$.data.{f}", "string")
    for f in _LONG_FIELDS:
        cols[f] = json_long(doc, f"$.data.{f}")
    cols["item_rating"] = F.try_variant_get(doc, "$.data.item_rating", ITEM_RATING_TYPE)
    cols["shop_vouchers"] = F.try_variant_get(doc, "$.data.shop_vouchers", SHOP_VOUCHERS_TYPE)
    cols["categories"] = F.try_variant_get(doc, "$.data.categories", CATEGORIES_TYPE)
    return [cols[f].alias(f) for f in DETAIL_FIELDS]


def usable_details(details: DataFrame) -> DataFrame:
    """Usable detail rows, typed: itemid, shopid (the request), fetched_at, body, item fields."""
    classified = classify_details(details).filter(F.col("reason").isNull())
    return classified.select("itemid", "shopid", "fetched_at", "body", *typed_detail_fields(F.col("doc")))


def detail_outcomes(details: DataFrame) -> DataFrame:
    """Both outcomes of reading detail responses, from one parse, told apart by ``rejected``.

    Usable rows carry the item fields and ``body_hash``; rejected ones their
    reason and raw body.
    """
    rejected = F.col("reason").isNotNull()
    return classify_details(details).select(
        "itemid", "shopid", "fetched_at", "http_status", "reason", F.when(rejected, F.col("body")).alias("body"),
        F.xxhash64("body").alias("body_hash"), *typed_detail_fields(F.col("doc")), rejected.alias("rejected"),
    )


def hashed(rows: DataFrame) -> DataFrame:
    """``rows`` with ``body_hash`` in place of the body."""
    return rows.withColumn("body_hash", F.xxhash64("body")).drop("body")


def newest_per_key(rows: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """For each key: ``best`` (the ``fields`` of a row with the latest fetched_at), that time ``at``, and ``contested``.

    ``contested`` is true where rows with different bodies share the latest
    time.  Bodies are long, so ``rows`` and the shuffle carry ``body_hash`` in
    their place; each task keeps one candidate per key before it.
    """
    newest = F.struct("fetched_at", "body_hash")
    picked = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*fields), newest).alias("best"),
        F.max(newest).alias("high"),
        F.max(F.struct("fetched_at", F.bitwise_not("body_hash").alias("inverse"))).alias("low"),
    )
    contested = F.col("high.body_hash") != F.bitwise_not("low.inverse")
    return picked.select(*keys, "best", F.col("high.fetched_at").alias("at"), contested.alias("contested"))


def latest_per_key(details: DataFrame, keys: list[str], fields: list[str], read=usable_details,
                   rows: DataFrame | None = None) -> DataFrame:
    """For each key, the ``fields`` of the row with the latest fetched_at, ties to the greatest body.

    ``keys`` include itemid and shopid.  ``read`` turns raw responses into
    typed rows with itemid, shopid, fetched_at and body; ``rows`` are the same
    rows, hashed, where a job has them already.  Only where different bodies
    share a key's latest time are those few responses read again and compared
    whole.
    """
    picked = newest_per_key(hashed(read(details)) if rows is None else rows, keys, fields)
    return settle_ties(picked, details, keys, fields, read)


def settle_ties(picked: DataFrame, details: DataFrame, keys: list[str], fields: list[str], read=usable_details) -> DataFrame:
    """The ``fields`` per key of ``newest_per_key`` rows, the contested ones decided by the greatest body in ``details``."""
    picked = saved(picked, "latest-rows")
    settled = picked.filter(~F.col("contested")).select(*keys, "best.*")
    items = ["itemid", "shopid"]
    fetches = picked.filter("contested").select(*[F.col(c).alias(f"tied_{c}") for c in items], F.col("at").alias("tied_fetched_at"))
    if fetches.isEmpty():
        return settled
    same = [F.col(c).eqNullSafe(F.col(f"tied_{c}")) for c in [*items, "fetched_at"]]
    again = details.join(fetches, same, "left_semi")
    best = F.max_by(F.struct(*fields), F.struct("fetched_at", "body")).alias("best")
    return settled.unionByName(read(again).groupBy(*keys).agg(best).select(*keys, "best.*"))


def one_per_fetch(details: DataFrame, field: str) -> DataFrame:
    """(itemid, shopid, fetched_at, ``field``): one row per fetch with a usable response, ties to the greatest body."""
    return latest_per_key(details, ["itemid", "shopid", "fetched_at"], [field])


def prices_per_fetch(details: DataFrame) -> DataFrame:
    """(itemid, shopid, fetched_at, price) as ``one_per_fetch``, over the responses that state a price."""
    return latest_per_key(details, ["itemid", "shopid", "fetched_at"], ["price"],
                          lambda d: usable_details(d).filter(F.col("price").isNotNull()))


def _described(details: DataFrame) -> DataFrame:
    classified = classify_details(details).filter(F.col("reason").isNull())
    return classified.select(
        "itemid", "shopid", "fetched_at", "body",
        F.try_variant_get(F.col("doc"), "$.data.name", "string").alias("name"),
        F.try_variant_get(F.col("doc"), "$.data.description", "string").alias("description"),
    )


def latest_descriptions(details: DataFrame) -> DataFrame:
    """Per request (itemid, shopid): name and whole description text of the latest usable detail."""
    return latest_per_key(details, ["itemid", "shopid"], ["name", "description"], _described)


def latest_usable_details(details: DataFrame, fields: list[str] | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Per request (itemid, shopid): ``fields`` (by default all) of the usable row with the latest fetched_at, ties to the greatest body.

    Only these fields are taken from the bodies, shuffled and written.  ``rows``
    are the usable rows of ``detail_outcomes``, where a job has them already.
    """
    return latest_per_key(details, ["itemid", "shopid"], fields or [*DETAIL_FIELDS, "fetched_at"], rows=rows)


DOCUMENT_FIELDS = ["name", "price", "historical_sold", "shop_location", "description"]


def latest_documents(details: DataFrame) -> DataFrame:
    """Per request (itemid, shopid): what a search document says about an item, from its latest usable detail."""

    def read(rows: DataFrame) -> DataFrame:
        classified = classify_details(rows).filter(F.col("reason").isNull())
        typed = [*typed_detail_fields(F.col("doc")), json_text(F.col("doc"), "$.data.description").alias("description")]
        return classified.select("itemid", "shopid", "fetched_at", "body", *typed).select("itemid", "shopid", "fetched_at", "body", *DOCUMENT_FIELDS)

    return latest_per_key(details, ["itemid", "shopid"], DOCUMENT_FIELDS, read)


def items_from(keys: DataFrame, latest: DataFrame) -> DataFrame:
    """The item table, with the fields in ``latest``: one row per distinct (topic, itemid, shopid) that has a usable detail."""
    found = listed_topics(keys).join(latest, ["itemid", "shopid"], "inner")
    return found.select(*[c for c in ITEM_COLUMNS if c in found.columns])


def items_by_key(keys: DataFrame, latest: DataFrame) -> DataFrame:
    """The item table reduced to one row per (itemid, shopid); no topic column."""
    listed = keys.select("itemid", "shopid").distinct()
    return latest.join(listed, ["itemid", "shopid"], "left_semi")
