"""Streaming state of items from detail responses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bazaar.plans.workspace import run_dir
from bazaar.sources.tables import read_table, stream_parquet, table_path
from bazaar.streaming import jobs as S


def stream_detail_responses(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Detail responses as a stream, in stored order."""
    return stream_parquet(spark, table_path(tables_dir, "detail_responses"), max_files_per_trigger)


def stream_latest_item_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the latest usable state per item by stream; return the state table after all input."""
    out = run_dir(spark, "item_state")
    table = os.path.join(out, "state")
    q = S.latest_item_state(stream_detail_responses(spark, tables_dir), table, os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return S.read_item_state(spark, table, read_table(spark, tables_dir, "detail_responses"))
