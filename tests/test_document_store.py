"""Loads of the document store: whole or absent, however tasks fail; documents are made up for the test."""

import pytest
from pyspark.sql import functions as F

from bazaar.sources.document_store import read_store, write_load


def documents(spark, n, source="{}"):
    return spark.range(0, n, 1, 4).select(F.lit("kv").alias("_index"), F.col("id").cast("string").alias("_id"), F.lit(source).alias("_source"))


def stored(spark, root):
    return sorted((r._id, r._source) for r in read_store(spark, root).collect())


def test_loads_show_whole_or_not_at_all(spark, tmp_path):
    root = str(tmp_path / "store")
    assert stored(spark, root) == []
    broken = documents(spark, 40_000).withColumn("_source", F.when(F.col("_id") == "39990", F.raise_error(F.lit("lost"))).otherwise(F.col("_source")))
    with pytest.raises(Exception, match="lost"):
        write_load(broken, root, "first")
    assert stored(spark, root) == []
    write_load(documents(spark, 50), root, "first")
    want = sorted((str(i), "{}") for i in range(50))
    assert stored(spark, root) == want
    with pytest.raises(Exception, match="lost"):
        write_load(broken, root, "first")
    assert stored(spark, root) == want
    write_load(documents(spark, 50), root, "first")
    assert stored(spark, root) == want
    write_load(documents(spark, 1, "[1]").unionByName(documents(spark, 1, "[1]")), f"file:{root}", "second")
    assert stored(spark, root) == sorted([*want, ("0", "[1]"), ("0", "[1]")])
    write_load(documents(spark, 0), root, "second")
    assert stored(spark, root) == want
