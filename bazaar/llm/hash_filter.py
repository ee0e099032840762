"""A set of 64-bit hashes as a bitmap of fixed size, small enough to broadcast whatever the data.

A clear bit proves that a hash is absent.  A larger set only makes more absent
hashes look present, so whatever passes must still be joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 8 MB.
FILTER_BITS = 1 << 26
_BLOCK = 4096  # bytes of one block in Spark's bitmap functions


def hash_filter(df: DataFrame, column: str) -> np.ndarray:
    """The bitmap of the hashes in ``column``, built by the cluster in blocks of 4 KB."""
    slot = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    blocks = df.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in blocks.toLocalIterator():
        bits[(r.block - 1) * _BLOCK : r.block * _BLOCK] = np.frombuffer(r.bits, np.uint8)
    return bits


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``hashes`` may be in the filter."""
    slot = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return ((bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1).astype(bool)


def listed(df: DataFrame, id: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``id`` may be among those of ``ids``, so that a join moves little else.

    Both columns are named ``id`` and have one type.
    """
    own = F.xxhash64(id).alias("_hash")
    bits = df.sparkSession.sparkContext.broadcast(hash_filter(ids.select(own), "_hash"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = may_hold(bits.value, batch.column(0).to_numpy().view(np.uint64))
            yield batch.select(names).filter(pa.array(kept))

    names = df.columns
    return df.select(own, *names).mapInArrow(run, df.schema)
