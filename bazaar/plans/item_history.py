"""The history of all items, kept as dated versions and extended by daily loads."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.time import utc_day
from bazaar.operators.crawl import latest_per_key, usable_details
from bazaar.operators.history import ITEM, STATE, versions
from bazaar.plans.workspace import run_dir, saved
from bazaar.sources.parts import current, read_parts, replace_parts
from bazaar.sources.tables import read_table

_STATE_SCHEMA = "name string, price bigint, price_before_discount bigint, discount string, item_status string, shop_location string"
FETCHES = f"bucket int, itemid bigint, shopid bigint, fetched_at timestamp, {_STATE_SCHEMA}, body_hash bigint"
VERSIONS = f"bucket int, itemid bigint, shopid bigint, {_STATE_SCHEMA}, valid_from timestamp, valid_to timestamp, n_fetches bigint"
_FETCH = [*ITEM, "fetched_at"]


def _one_per_fetch(responses: DataFrame) -> DataFrame:
    hashed = lambda rows: usable_details(rows).withColumn("hash", F.xxhash64("body"))
    return latest_per_key(responses, _FETCH, [*STATE, "hash"], hashed).withColumnRenamed("hash", "body_hash")


def load_history(responses: DataFrame, landed: DataFrame, root: str, buckets: int = 16) -> None:
    """Add ``responses`` to the history at ``root``.

    They may be late, or loaded before: versions come out as if everything had
    been loaded at once.  Items lie in hash buckets, and only buckets with new
    fetches are written again.  The history keeps each fetch's state and a hash
    of its body.  Where two loads hold different bodies for one fetch, those
    few are read again from ``landed``, all responses so far, and the greatest counts.
    A load that died halfway is finished by running it again.  ``buckets`` holds
    for a new history; for 100 million items take some 2,000.
    """
    spark, kept_at = responses.sparkSession, os.path.join(root, "fetches")
    before = current(spark, kept_at)
    buckets = int(before.notes.get("buckets", buckets))
    new = saved(_one_per_fetch(responses).withColumn("bucket", F.pmod(F.xxhash64(*ITEM), F.lit(buckets)).cast("int")), "new-fetches")
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
    if not touched:
        return
    columns = [c.split()[0] for c in FETCHES.split(", ")]
    old = read_parts(spark, kept_at, FETCHES, touched, before)
    both = old.unionByName(new.select(columns)).groupBy("bucket", *_FETCH)
    merged = saved(both.agg(F.min_by(F.struct(*STATE, "body_hash"), "body_hash").alias("s"), (F.min("body_hash") != F.max("body_hash")).alias("differ")), "merged-fetches")
    rows = merged.select("bucket", *_FETCH, "s.*", "differ")
    unclear = rows.where("differ").select("bucket", *_FETCH)
    if not unclear.isEmpty():
        again = _one_per_fetch(landed.join(unclear, _FETCH, "left_semi")).join(unclear, _FETCH)
        rows = rows.where("NOT differ").drop("differ").unionByName(again)
    replace_parts(rows.select(columns), kept_at, "bucket", {"buckets": str(buckets)})
    dated = versions(read_parts(spark, kept_at, FETCHES, touched))
    dated = dated.withColumn("bucket", F.pmod(F.xxhash64(*ITEM), F.lit(buckets)).cast("int"))
    replace_parts(dated, os.path.join(root, "versions"), "bucket")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions; those valid at a time t have valid_from <= t and valid_to null or > t."""
    return read_parts(spark, os.path.join(root, "versions"), VERSIONS).drop("bucket")


def item_history(spark: SparkSession, tables_dir: str, daily: int = 2, buckets: int = 16) -> DataFrame:
    """Load the item details into a new history: first all but the last ``daily`` days at once, then these day by day."""
    root = run_dir(spark, "item_history")
    details = read_table(spark, tables_dir, "detail_responses")
    last = details.agg(utc_day(F.max("fetched_at"))).first()[0]
    if last is not None:
        days = [last - dt.timedelta(days=i) for i in reversed(range(daily))]
        starts = [F.timestamp_seconds(F.lit((d - dt.date(1970, 1, 1)).days * 86_400)) for d in days]
        at = F.col("fetched_at")
        load_history(details.where(at < starts[0]) if starts else details, details, root, buckets)
        for i, start in enumerate(starts):
            load_history(details.where((at >= start) & (at < starts[i + 1]) if i + 1 < len(starts) else at >= start), details, root, buckets)
    return read_history(spark, root)
