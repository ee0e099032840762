"""Compares two copies of a table without joining what is equal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sums(rows: DataFrame) -> DataFrame:
    """Per bucket the number of rows and two checksums that don't depend on their order."""
    sums = [F.bit_xor(F.xxhash64(F.struct(*rows.columns), F.lit(i))) for i in (0, 1)]
    return rows.groupBy("bucket").agg(F.struct(F.count("*"), *sums).alias("sums"))


def unequal_buckets(left: DataFrame, right: DataFrame, keys: list[str], buckets: int = 4096) -> tuple[DataFrame, DataFrame]:
    """The rows of both sides, with their ``bucket``, in those hash buckets of ``keys`` that aren't equal.

    Each side is read once for its checksums, a few numbers per bucket, and
    once more for the buckets that differ.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("bucket")
    left, right = left.select(bucket, "*"), right.select(bucket, "*")
    both = _sums(left).join(_sums(right).withColumnRenamed("sums", "others"), "bucket", "full_outer")
    differ = [r["bucket"] for r in both.where(~F.col("sums").eqNullSafe(F.col("others"))).select("bucket").collect()]
    return left.where(F.col("bucket").isin(differ)), right.where(F.col("bucket").isin(differ))
