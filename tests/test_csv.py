import datetime as dt

from pyspark.sql.types import StructType

from bazaar.sources import csv as csvio


def test_csv_round_trip_keeps_text_and_nested(spark, scratch):
    schema = StructType.fromDDL(
        "topic string, id bigint, name string, tags array<bigint>, r struct<s:double,c:array<bigint>>, at timestamp")
    # Text cells made up for the test, with the characters that break naive CSV.
    rows = [
        ("1", 1, ' lead and "quoted", comma\nnew line ', [1, 2], {"s": 4.25, "c": [1, 0]}, dt.datetime(2026, 11, 1, 1, 2, 3, 456789)),
        ("1", 2, "Đồ gia dụng", [], None, None),
        ("2", 3, None, None, {"s": None, "c": None}, dt.datetime(2026, 11, 2)),
    ]
    df = spark.createDataFrame(rows, schema)
    path = scratch + "/csv"
    csvio.write_csv(df, path, partition_by=["topic"], replace_partitions_only=True)
    back = csvio.read_csv(spark, path, schema).select(*schema.fieldNames())
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == sorted(map(tuple, df.collect()), key=lambda r: r[1])
    # Rewriting one topic keeps the other.
    csvio.write_csv(df.filter("topic = '2'"), path, partition_by=["topic"], replace_partitions_only=True)
    assert csvio.read_csv(spark, path, schema).count() == 3
