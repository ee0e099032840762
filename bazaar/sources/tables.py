"""Landed tables, one Parquet dataset per name under a tables folder.

Reads are lazy; Catalyst prunes columns and pushes filters into the scan, so
a job that uses two columns of a wide table reads only those two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name``: a ``name.parquet`` file or folder under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table."""
    return spark.read.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file or folder (one metadata call to its file system)."""
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(jpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is one file rather than a folder (one metadata call to its file system)."""
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(jpath).isFile()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The ``name=value`` folders directly under ``path``, none where it doesn't exist (one metadata call)."""
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    if not path_exists(spark, path):
        return []
    found = jpath.getFileSystem(sc._jsc.hadoopConfiguration()).listStatus(jpath)
    return sorted(f.getPath().getName() for f in found if f.isDirectory() and "=" in f.getPath().getName())


# How much of a backlog one micro-batch takes unless a number of files is asked for.
BATCH_BYTES = 100 * 2**30


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet at ``path`` as a stream: a folder (new files arrive in later batches) or one file.

    A single file is streamed through its folder with a name filter, so
    nothing is copied.  The schema is taken from the data once.  A backlog is
    read in batches of ``max_files_per_trigger`` files, or of ``BATCH_BYTES``.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
