"""Headed CSV for category and item tables, with nested columns as JSON text.

Spark's CSV defaults would trim spaces, break doubled quotes and embedded
newlines, and refuse arrays.  These options keep every text cell exactly:
quotes escaped by doubling, multi-line cells, no trimming.  Nested columns
are written with ``to_json`` and parsed back with ``from_json`` and the
declared type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def _nested(dtype) -> bool:
    return isinstance(dtype, (ArrayType, StructType, MapType))


def to_csv_shape(df: DataFrame) -> DataFrame:
    """Nested columns as compact JSON text; other columns unchanged."""
    return df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if _nested(f.dataType) else F.col(f.name)
        for f in df.schema.fields
    ])


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              single_file: bool = False, replace_partitions_only: bool = False) -> None:
    """Write ``df`` as headed CSV, overwriting.

    With ``replace_partitions_only`` only the partition folders present in
    ``df`` are replaced (dynamic partition overwrite) and the others kept.
    Rows of one partition folder are gathered into few files, while adaptive
    execution splits a folder that holds a large share of them.
    ``single_file`` is for small dimension tables meant to be one file.
    """
    out = to_csv_shape(df)
    if single_file:
        out = out.coalesce(1)
    elif partition_by:
        out = out.hint("rebalance", *partition_by)
    w = out.write.mode("overwrite").options(**_CSV_OPTIONS)
    if replace_partitions_only:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV written by ``write_csv`` back with its declared schema.

    Nested columns are read as text and parsed with ``from_json``; a
    partition column named in ``schema`` takes the declared type instead of
    an inferred one.
    """
    text_schema = StructType([
        StructField(f.name, StringType() if _nested(f.dataType) else f.dataType, True) for f in schema.fields
    ])
    raw = spark.read.options(**_CSV_OPTIONS).schema(text_schema).csv(path)
    return raw.select(*[
        F.from_json(F.col(f.name), f.dataType).alias(f.name) if _nested(f.dataType) else F.col(f.name)
        for f in schema.fields
    ])
