"""Tables kept in parts, such as days or hash buckets, of which a job replaces only some.

Each part is a folder of Parquet files.  A small version table says which
folder holds which part, so replacing parts takes two steps: write new folders,
then a new version.  Readers see the table before or after that, never a mix,
and a job that dies in between leaves the table as it was.  Parts that a job
doesn't touch keep their files.  Folders of earlier versions stay for those who
still read them.

One job at a time may change a table.
"""

from __future__ import annotations

import os
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bazaar.sources.tables import folder_names, path_exists

VERSIONS = "_versions"


class Version(NamedTuple):
    """Where each part lies, and what the job that wrote it noted, such as how far it had read its source."""

    number: int
    parts: dict[str, str]
    notes: dict[str, str]


def current(spark: SparkSession, root: str) -> Version:
    """The table's latest complete version; number 0 and no parts where there is none."""
    numbers = sorted((int(n.partition("=")[2]) for n in folder_names(spark, os.path.join(root, VERSIONS))), reverse=True)
    for number in numbers:
        path = os.path.join(root, VERSIONS, f"version={number}")
        if path_exists(spark, os.path.join(path, "_SUCCESS")):
            rows = spark.read.parquet(path).collect()
            return Version(number, {r["name"]: r["value"] for r in rows if r["part"]}, {r["name"]: r["value"] for r in rows if not r["part"]})
    return Version(0, {}, {})


def read_parts(spark: SparkSession, root: str, schema: str, only: list | None = None, version: Version | None = None) -> DataFrame:
    """The table as it is now (or was in ``version``), or just the parts named in ``only``."""
    parts = (version or current(spark, root)).parts
    folders = [os.path.join(root, f) for p, f in parts.items() if only is None or p in {str(x) for x in only}]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_parts(rows: DataFrame, root: str, part: str, notes: dict[str, str] | None = None) -> Version:
    """Put ``rows`` in place of the parts that they name in column ``part``; returns the new version.

    A part's rows go to few files, a large part's to several.
    """
    spark, old = rows.sparkSession, current(rows.sparkSession, root)
    data = f"data-{uuid.uuid4().hex[:12]}"
    named = rows.withColumn("_part", rows[part]).hint("rebalance", "_part")
    named.write.partitionBy("_part").parquet(os.path.join(root, data))
    new = {n.partition("=")[2]: os.path.join(data, n) for n in folder_names(spark, os.path.join(root, data))}
    parts, notes = old.parts | new, old.notes | (notes or {})
    taken = [int(n.partition("=")[2]) for n in folder_names(spark, os.path.join(root, VERSIONS))]
    version = Version(max([0, *taken]) + 1, parts, notes)
    table = [(True, *p) for p in parts.items()] + [(False, *n) for n in notes.items()]
    path = os.path.join(root, VERSIONS, f"version={version.number}")
    spark.createDataFrame(table, "part boolean, name string, value string").coalesce(1).write.parquet(path)
    return version
