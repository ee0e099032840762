"""Turns the many small files of a landing stream into one table with few files per day."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.time import utc_day
from bazaar.sources.parts import current, read_parts, replace_parts
from bazaar.sources.tables import folder_names, path_exists
from bazaar.streaming.jobs import LANDED_KV_SCHEMA
from bazaar.streaming.sinks import batch_folder

COMPACTED_KV_SCHEMA = "day date, " + LANDED_KV_SCHEMA


def compact_landed(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Take the batches landed since the last run into ``table``; returns the table, one row per (partition, offset).

    ``landing`` holds a folder per batch.  Only days with new records are
    written again, so late records cost their own days.  The landed files are
    left alone: they can be removed once a version of ``table`` covers them.
    """
    before = current(spark, table)
    done = int(before.notes.get(landing, -1))
    batches = [n for n in (int(f.partition("=")[2]) for f in folder_names(spark, landing) if f.startswith("batch=")) if n > done]
    batches = [n for n in batches if path_exists(spark, os.path.join(batch_folder(landing, n), "_SUCCESS"))]
    if batches:
        new = spark.read.schema(LANDED_KV_SCHEMA).parquet(*[batch_folder(landing, n) for n in batches])
        new = new.select(utc_day(F.col("timestamp")).alias("day"), "*")
        days = [r["day"] for r in new.select("day").distinct().collect()]
        rows = read_parts(spark, table, COMPACTED_KV_SCHEMA, days, before).unionByName(new)
        replace_parts(rows.dropDuplicates(["partition", "offset"]), table, "day", {landing: str(max(batches))})
    return read_parts(spark, table, COMPACTED_KV_SCHEMA)
