import datetime as dt
import json
import os

from pyspark.sql import functions as F

from bazaar.plans.feed import read_landed

T = dt.datetime(2026, 11, 1)


def _files(root):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs)


def test_store_sends_every_row_once_per_partition(spark, scratch):
    from bazaar.sources.store import folder_store, send_partitions

    df = spark.createDataFrame([(str(i), "{}") for i in range(25)], "_id string, _source string")
    root = "file:" + os.path.join(scratch, "store")
    got = send_partitions(df, folder_store(root), partitions=3).collect()
    assert sorted(r["partition"] for r in got) == [0, 1, 2] and sum(r["sent"] for r in got) == 25
    lines = [json.loads(ln) for f in _files(os.path.join(scratch, "store")) for ln in open(f, encoding="utf-8")]
    assert sorted(int(d["_id"]) for d in lines) == list(range(25))


def test_store_batches_are_tried_again_and_counted(spark):
    from bazaar.sources.store import send_partitions

    class Flaky:
        """Made up for the test: every batch fails twice before it gets through, one document is refused, one batch never passes."""

        def __init__(self, partition):
            self.tries = 0

        def send(self, documents):
            self.tries += 1
            if self.tries % 3 or '"_id":"20"' in "".join(documents):
                raise ConnectionError("busy")
            return sum('"_id":"3"' in d for d in documents)

        def close(self):
            pass

    df = spark.range(21).select(F.col("id").cast("string").alias("_id")).coalesce(1)
    got = send_partitions(df, Flaky, partitions=1, batch_rows=7, attempts=3, wait=0.0).collect()
    lost = 7  # the batch of document 20, wherever it falls
    assert [(r["partition"], r["sent"] + r["failed"]) for r in got] == [(0, 21)] and got[0]["failed"] in (lost, lost + 1)
