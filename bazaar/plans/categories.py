"""Category-list jobs: the category table, its CSV, snapshots, changes and the full tree."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaar.operators import categories as CAT
from bazaar.plans.workspace import run_dir, shared_root
from bazaar.sources import csv as csvio
from bazaar.sources.tables import read_table

def category_schema() -> StructType:
    """The category table's schema (built on demand: parsing DDL needs a session)."""
    return StructType.fromDDL("position int, " + CAT.CATEGORY_FIELDS)


# Check SQL (DuckDB) over the landed tables registered as views under their names.
_LIST_OK = """CASE WHEN body IS NOT NULL AND json_valid(body)
        THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.data.category_list') = 'ARRAY', false)
        ELSE false END"""
CATEGORIES_FROM_RESPONSES_SQL = f"""
    WITH latest AS (SELECT body FROM category_responses WHERE {_LIST_OK}
                    ORDER BY fetched_at DESC, body DESC LIMIT 1),
    c AS (SELECT CAST(i AS INTEGER) AS position, json_extract(body, '$.data.category_list[' || i || ']') AS c
          FROM latest, range(0, CAST(json_array_length(body, '$.data.category_list') AS BIGINT)) AS t(i))
    SELECT position, TRY_CAST(json_extract_string(c, '$.catid') AS BIGINT) AS catid,
           TRY_CAST(json_extract_string(c, '$.parent_catid') AS BIGINT) AS parent_catid,
           json_extract_string(c, '$.name') AS name, json_extract_string(c, '$.display_name') AS display_name,
           json_extract_string(c, '$.image') AS image, json_extract_string(c, '$.unselected_image') AS unselected_image,
           json_extract_string(c, '$.selected_image') AS selected_image,
           TRY_CAST(json_extract_string(c, '$.level') AS BIGINT) AS level,
           CASE WHEN json_type(c, '$.children') IS NULL OR json_type(c, '$.children') = 'NULL' THEN NULL
                ELSE CAST(json_extract(c, '$.children') AS VARCHAR) END AS children,
           CASE WHEN json_type(c, '$.block_buyer_platform') = 'ARRAY'
                THEN CAST(json_extract(c, '$.block_buyer_platform') AS BIGINT[]) END AS block_buyer_platform
    FROM c
"""
SLICE_CATEGORIES_SQL = f"SELECT * FROM ({CATEGORIES_FROM_RESPONSES_SQL}) WHERE position >= 11 AND position < 12"
UPSERT_CATEGORY_SNAPSHOTS_SQL = f"""
    WITH u AS (SELECT DISTINCT fetched_at, body FROM category_responses WHERE {_LIST_OK}),
    c AS (SELECT fetched_at, body, json_extract(body, '$.data.category_list[' || i || ']') AS c
          FROM u, range(0, CAST(json_array_length(body, '$.data.category_list') AS BIGINT)) AS t(i)),
    cats AS (SELECT fetched_at, body, TRY_CAST(json_extract_string(c, '$.catid') AS BIGINT) AS catid,
                    json_extract_string(c, '$.name') AS name, json_extract_string(c, '$.display_name') AS display_name,
                    TRY_CAST(json_extract_string(c, '$.level') AS BIGINT) AS level FROM c),
    latest AS (SELECT max(fetched_at) AS t FROM u)
    SELECT catid, first(name ORDER BY fetched_at DESC, body DESC) AS name,
           first(display_name ORDER BY fetched_at DESC, body DESC) AS display_name,
           first(level ORDER BY fetched_at DESC, body DESC) AS level,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
           catid IN (SELECT catid FROM ({CATEGORIES_FROM_RESPONSES_SQL})) AS active
    FROM cats GROUP BY catid
"""


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_responses")


def write_category_csv(categories: DataFrame, path: str) -> None:
    """The category table as one headed CSV file, overwriting; the list cell as JSON text."""
    csvio.write_csv(categories.orderBy("position"), path, single_file=True)


def read_category_csv(spark: SparkSession, path: str) -> DataFrame:
    """A category CSV read back with the declared schema, the list cell parsed to an array."""
    return csvio.read_csv(spark, path, category_schema())


def categories_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level categories of the latest usable list, written as one headed CSV.

    Unusable responses are reported with their reason next to the CSV.
    """
    responses = _responses(spark, tables_dir)
    out = run_dir(spark, "categories")
    CAT.classify_category_responses(responses).filter(F.col("reason").isNotNull()).select(
        "fetched_at", "reason", "body"
    ).write.mode("overwrite").parquet(os.path.join(out, "rejected_responses"))
    cats = CAT.categories_from_latest(responses)
    write_category_csv(cats, os.path.join(out, "categories_csv"))
    return cats


def category_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category table written to CSV and read back; equal to the table."""
    path = os.path.join(run_dir(spark, "categories_round_trip"), "categories_csv")
    write_category_csv(CAT.categories_from_latest(_responses(spark, tables_dir)), path)
    return read_category_csv(spark, path)


def slice_categories(spark: SparkSession, tables_dir: str, a: int = 11, b: int = 12) -> DataFrame:
    """Categories at positions a <= position < b of the latest list."""
    return CAT.slice_categories(CAT.categories_from_latest(_responses(spark, tables_dir)), a, b)


def category_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories added, removed or changed between consecutive usable fetches."""
    return CAT.snapshot_changes(_responses(spark, tables_dir))


def upsert_category_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current category dimension, written as a new snapshot and returned as written."""
    path = os.path.join(run_dir(spark, "category_dimension"), "snapshot")
    CAT.category_dimension(_responses(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def category_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root, depth and path of every category at any depth of the latest list."""
    shared_root(spark)  # the level-by-level walk checkpoints into the shared folder
    nodes = CAT.category_nodes(spark, _responses(spark, tables_dir))
    return CAT.resolve_tree(nodes)
