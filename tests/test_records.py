import datetime as dt

from bazaar.operators import records as R

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def test_late_records_across_blocks(spark):
    t = dt.datetime(2026, 11, 1, 12)
    m = lambda x: t + dt.timedelta(minutes=x)
    rows = [(b"k", b"v", "a", 0, o, m(x), 0) for o, x in [(0, 0), (1, 10), (2, 5), (3, 11), (5, 2), (9, 30), (10, 29.5)]]
    rows.append((b"k", b"v", "a", 0, 5, m(2), 0))  # captured twice
    rows.append((b"k", b"v", "a", 1, 0, m(0), 0))
    df = spark.createDataFrame(rows, SCHEMA)
    for block in (2, 3, 1 << 16):
        got = sorted((r["offset"], r["lag_seconds"]) for r in R.late_records(df, 60.0, block=block).collect())
        assert got == [(2, 300.0), (5, 540.0)]


def test_distinct_estimates_small_counts_exact(spark):
    t = dt.datetime(2026, 11, 1)
    rows = [(str(i % 7).encode(), None if i % 5 == 0 else str(i).encode(), "a", 0, i, t, 0) for i in range(50)]
    rows += [rows[3]]
    got = R.distinct_estimates(spark.createDataFrame(rows, SCHEMA)).first()
    assert (got["n_records"], got["keys_est"], got["values_est"]) == (50, 7, 40)


def test_per_minute_counts(spark):
    t = dt.datetime(2026, 11, 1, 12, 0, 30)
    rows = [(b"a", b"1", "x", 0, 1, t, 0), (b"a", None, "x", 0, 2, t, 0), (None, b"2", "x", 0, 3, t, 0),
            (b"b", b"3", "x", 0, 4, t + dt.timedelta(seconds=40), 0), (b"a", b"1", "x", 0, 1, t, 0)]
    got = sorted(tuple(r) for r in R.per_minute_counts(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("x", dt.datetime(2026, 11, 1, 12, 0), 3, 1, 1), ("x", dt.datetime(2026, 11, 1, 12, 1), 1, 1, 0)]
