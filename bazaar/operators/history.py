"""Dated versions of items from their single fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.operators.analytics import with_previous

ITEM = ["itemid", "shopid"]
STATE = ["name", "price", "price_before_discount", "discount", "item_status", "shop_location"]


def versions(fetches: DataFrame) -> DataFrame:
    """Each item's longest runs of fetches that agree in ``STATE``, with valid_from, valid_to (null for the last) and n_fetches.

    ``fetches`` holds one row per (itemid, shopid, fetched_at).  Fetches are
    numbered within their day, and days by running totals, so no task sorts
    all fetches of an item.
    """
    day = F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000))
    in_day = Window.partitionBy(*ITEM, "day").orderBy("fetched_at")
    rows = with_previous(fetches.select(*ITEM, "fetched_at", F.struct(*STATE).alias("state")), "state").withColumn("day", day)
    rows = rows.withColumn("nth", F.row_number().over(in_day)).withColumn("starts", ~F.col("previous").eqNullSafe(F.col("state")))

    here = F.struct("fetched_at", "nth")
    days = rows.groupBy(*ITEM, "day").agg(F.count("*").alias("n"), F.min(F.when(F.col("starts"), here)).alias("first"))
    by_day = Window.partitionBy(*ITEM).orderBy("day")
    days = days.withColumn("before", F.sum("n").over(by_day) - F.col("n")).withColumn("total", F.sum("n").over(Window.partitionBy(*ITEM)))
    first = F.when(F.col("first").isNotNull(), F.struct(F.col("first.fetched_at").alias("at"), (F.col("before") + F.col("first.nth")).alias("place")))
    later = F.first(first, ignorenulls=True).over(by_day.rowsBetween(1, Window.unboundedFollowing))
    days = days.select(*ITEM, "day", "before", "total", later.alias("later"))

    starts = rows.where("starts").withColumn("next", F.lead(here).over(in_day)).join(days, [*ITEM, "day"])
    following = F.coalesce(F.col("before") + F.col("next.nth"), F.col("later.place"), F.col("total") + 1)
    return starts.select(
        *ITEM, "state.*", F.col("fetched_at").alias("valid_from"), F.coalesce("next.fetched_at", "later.at").alias("valid_to"),
        (following - F.col("before") - F.col("nth")).alias("n_fetches"),
    )
