"""One search document per item, kept up to date by merges that write only what they touch."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.analytics import merge_snapshots
from bazaar.operators.crawl import DOCUMENT_FIELDS, latest_documents
from bazaar.operators.records import unique_records
from bazaar.plans.workspace import run_dir, saved
from bazaar.sources.parts import current, read_parts, replace_parts
from bazaar.sources.tables import read_table
from bazaar.streaming.jobs import type_item_records
from bazaar.streaming.totals import CATALOG_TOPIC

FIELDS = ["itemid", "shopid", "topic", *DOCUMENT_FIELDS]
SCHEMA = (
    "bucket int, _id string, itemid bigint, shopid bigint, topic string, name string, price bigint, "
    "historical_sold bigint, shop_location string, description string"
)


def document_id() -> Column:
    """An item's document id: ``<itemid>-<shopid>``."""
    return F.concat_ws("-", F.col("itemid").cast("string"), F.col("shopid").cast("string"))


def merge_documents(updates: DataFrame, index: str, buckets: int = 64) -> DataFrame:
    """Merge ``updates`` (some of ``FIELDS``, one row per item) into the document table at ``index``; returns the table.

    A field that is null or missing in an update keeps its value.  Documents
    lie in hash buckets by id, and only buckets with updates are written again.
    ``buckets`` holds for a new table; for 100 million documents take some 2,000.
    """
    spark = updates.sparkSession
    before = current(spark, index)
    buckets = int(before.notes.get("buckets", buckets))
    missing = {f: F.lit(None).cast(kind) for f, kind in (x.strip().split() for x in SCHEMA.split(",")) if f in FIELDS and f not in updates.columns}
    updates = updates.withColumns(missing).withColumn("_id", document_id())
    updates = saved(updates.select(F.pmod(F.xxhash64("_id"), F.lit(buckets)).cast("int").alias("bucket"), "_id", *FIELDS), "document-updates")
    touched = [r["bucket"] for r in updates.select("bucket").distinct().collect()]
    if touched:
        old = read_parts(spark, index, SCHEMA, touched, before)
        replace_parts(merge_snapshots(old, updates, ["bucket", "_id"], FIELDS, ()), index, "bucket", {"buckets": str(buckets)})
    return read_parts(spark, index, SCHEMA).select("_id", *FIELDS)


def latest_messages(records: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Per ``keys`` the ``fields`` of the latest readable item message: by time, then partition, then offset."""
    typed = type_item_records(unique_records(records.where(F.col("topic") == CATALOG_TOPIC))).where("_good")
    latest = F.max_by(F.struct(*fields), F.struct("timestamp", "partition", "offset")).alias("latest")
    return typed.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def upsert_item_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the catalog topic's items as documents, then merge the crawl's latest details into them."""
    index = os.path.join(run_dir(spark, "item_index"), "documents")
    feed = ["topic", "name", "price", "historical_sold", "shop_location"]
    merge_documents(latest_messages(read_table(spark, tables_dir, "topic_records"), ["itemid", "shopid"], feed), index)
    return merge_documents(latest_documents(read_table(spark, tables_dir, "detail_responses")), index)
