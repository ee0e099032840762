"""The whole catalog flow in one job: crawl responses to items, topic, landed table and report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import crawl as C
from bazaar.operators.analytics import category_report
from bazaar.plans.catalog import item_json, item_keys_from_search
from bazaar.plans.categories import categories_from_responses
from bazaar.plans.workspace import run_dir, split_outcomes
from bazaar.sources.tables import path_exists, read_table
from bazaar.sources.topics import publish, stream_records
from bazaar.streaming.jobs import ITEM_TOPIC_COLUMNS, land_item_topic, type_item_records
from bazaar.streaming.totals import CATALOG_TOPIC


def land_items(spark: SparkSession, topic_path: str, out: str) -> DataFrame:
    """Land the item messages at ``topic_path`` as a typed table under ``out``; run again, it takes only new messages."""
    table = os.path.join(out, "items")
    land_item_topic(stream_records(spark, topic_path), table, os.path.join(out, "quarantine"), os.path.join(out, "checkpoint")).awaitTermination()
    if path_exists(spark, table):
        return spark.read.parquet(table).select(*ITEM_TOPIC_COLUMNS)
    return type_item_records(read_table(spark, os.path.dirname(topic_path), os.path.basename(topic_path)).limit(0)).select(*ITEM_TOPIC_COLUMNS)


def catalog_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report line per category, from items that went through the catalog topic.

    Search pages and detail responses that can't be used go to quarantine with
    their reason, as do messages that can't be read.
    """
    out = run_dir(spark, "catalog_flow")
    details = read_table(spark, tables_dir, "detail_responses")
    usable = split_outcomes(C.detail_outcomes(details), os.path.join(out, "details"))
    items = C.items_from(item_keys_from_search(spark, tables_dir), C.latest_usable_details(details, rows=usable))
    topic = os.path.join(out, "records")
    publish(item_json(items), topic, CATALOG_TOPIC, key=None, value="value")
    landed = land_items(spark, topic, out).withColumn("item_rating", F.from_json("item_rating", C.ITEM_RATING_TYPE))
    return category_report(landed, categories_from_responses(spark, tables_dir))
