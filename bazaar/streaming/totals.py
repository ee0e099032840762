"""Running totals per category over the item messages of the catalog topic.

An item counts with its latest message alone.  So the stream keeps each item's
latest figures as state; when newer ones arrive, its category gets the new
figures and loses the old ones.  A late or repeated message changes nothing,
whatever batch it comes in, and a restart goes on from the checkpointed state.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from bazaar.operators.analytics import MONEY, revenue_col
from bazaar.sources.tables import path_exists
from bazaar.streaming.jobs import type_item_records
from bazaar.streaming.sinks import adding_writer, exactly_once_writer, read_totals

CATALOG_TOPIC = "catalog-items"
#: An item's state: when its latest message was sent and where it stands, then its figures.
FIGURES = f"at bigint, partition int, offset bigint, units bigint, revenue {MONEY}, engagement bigint"
CHANGES = f"topic string, n_items bigint, units bigint, revenue {MONEY}, engagement bigint, at bigint"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


class LatestFigures(StatefulProcessor):
    """Keeps the figures of an item's latest message; gives what a newer one changes in its category."""

    def init(self, handle) -> None:
        self.latest = handle.getValueState("latest", FIGURES)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new = max((r["at"], r["partition"], r["offset"], r["units"], r["revenue"], r["engagement"]) for r in rows)
        old = self.latest.get()
        if old is not None and tuple(old)[:3] >= new[:3]:
            return
        self.latest.update(new)
        units, revenue, engagement = (n - o for n, o in zip(new[3:], tuple(old)[3:] if old else (0, 0, 0)))
        yield Row(topic=key[0], n_items=0 if old else 1, units=units, revenue=revenue, engagement=engagement, at=new[0])

    def close(self) -> None:
        pass


def _added(rows: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast(kind).alias(c) for c, kind in (("n_items", "bigint"), ("units", "bigint"), ("revenue", MONEY), ("engagement", "bigint"))]
    return rows.groupBy("topic").agg(*sums, F.max("at").alias("at"))


@contextmanager
def _rocksdb(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, on disk and in the checkpoint, which item state needs."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def category_totals(records: DataFrame, out_dir: str, quarantine_dir: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the totals stream and the one that sets unreadable messages aside, with their raw bytes."""
    typed = type_item_records(records.where(F.col("topic") == CATALOG_TOPIC))
    count = lambda *fields: sum((F.coalesce(f, F.lit(0)) for f in fields), F.lit(0).cast("bigint"))
    figures = typed.where("_good").select(
        "topic", "itemid", "shopid", F.unix_micros("timestamp").alias("at"), "partition", "offset",
        count("historical_sold").alias("units"), revenue_col().alias("revenue"), count("liked_count", "cmt_count").alias("engagement"),
    )
    changes = figures.groupBy("topic", "itemid", "shopid").transformWithState(LatestFigures(), CHANGES, "Update", "None")
    unreadable = typed.where("not _good").select("partition", "offset", F.col("value").alias("raw_value"))
    trigger = trigger or {"availableNow": True}
    with _rocksdb(records.sparkSession):
        return [
            changes.writeStream.outputMode("update").foreachBatch(adding_writer(out_dir, _added))
            .option("checkpointLocation", os.path.join(checkpoint, "totals")).trigger(**trigger).start(),
            unreadable.writeStream.foreachBatch(exactly_once_writer(quarantine_dir))
            .option("checkpointLocation", os.path.join(checkpoint, "unreadable")).trigger(**trigger).start(),
        ]


def read_category_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals after the latest batch: topic, n_items, units, revenue, engagement, last_update."""
    found = read_totals(spark, out_dir, _added) if path_exists(spark, out_dir) else spark.createDataFrame([], CHANGES)
    return found.select("topic", "n_items", "units", "revenue", "engagement", F.timestamp_micros("at").alias("last_update"))
