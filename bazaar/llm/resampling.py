"""Draws documents by their importance for a target distribution.

A document's features are its words and pairs of neighbouring words, counted
in ``BUCKETS`` buckets.  A bucket that is fuller in the target texts than in
the corpus gains, an emptier one loses; a document's weight is the mean gain of
its features.  Random noise that depends on the document's id alone turns the
weights into scores, so that taking the highest scores draws without
replacement, in proportion to importance.

1. Each task counts its texts' buckets in one array; the sums of all tasks, as
   many numbers as there are buckets, give the array of gains.
2. A second pass looks up the features' gains and scores every document.
3. The last score to be drawn is found by quickselect: random pivots cut the
   keys that are still in question into ranges, one count a range tells where
   the wanted place lies, and only that range goes on.  Nothing is sorted.
4. The drawn documents alone are sorted, in ranges, and numbered.

Defined results: null and empty texts have no words, no features and weight 0;
a null id counts as an empty one for the noise and comes last among ties; rows
that repeat an id are drawn one by one.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.storage import stored
from bazaar.llm.words import Splitter, Words, texts_in_slices

BUCKETS = 10_000
#: Bytes of a word that are hashed along with those of all other words; the rest of a longer one follows on its own.
_TOGETHER = 24


def _crc_table() -> np.ndarray:
    """What each byte does to a CRC-32 (reversed polynomial EDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (table >> 1)
    return table


_TABLE = _crc_table()


def _step(state: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return _TABLE[(state ^ byte) & 0xFF] ^ (state >> 8)


def _run_on(state: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC states after the bytes ``start:end`` of ``data``, one run for each state."""
    size = end - start
    order = np.argsort(-size)
    state, start, lengths = state[order], start[order], size[order]
    for j in range(min(_TOGETHER, int(size.max(initial=0)))):
        n = int(np.searchsorted(-lengths, -j))  # the runs longer than j
        state[:n] = _step(state[:n], data[start[:n] + j])
    for i in range(int(np.searchsorted(-lengths, -_TOGETHER))):
        rest = data[start[i] + _TOGETHER : start[i] + lengths[i]]
        state[i] = zlib.crc32(rest, int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    out = np.empty_like(state)
    out[order] = state
    return out


def feature_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of all words, then of all pairs of neighbours joined by a space: their bytes' CRC-32 modulo ``BUCKETS``."""
    fresh = np.full(len(words.start), 0xFFFFFFFF, np.uint32)
    one = _run_on(fresh, words.data, words.start, words.end)
    text = np.repeat(np.arange(len(words.count)), words.count)
    pairs = np.flatnonzero(text[1:] == text[:-1])
    two = _run_on(_step(one[pairs], 0x20), words.data, words.start[pairs + 1], words.end[pairs + 1])
    return np.concatenate([text, text[pairs]]), (np.concatenate([one, two]) ^ np.uint32(0xFFFFFFFF)) % BUCKETS


def bucket_counts(df: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counts = Splitter("symbol"), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, offsets in texts_in_slices(batch.column(0)):
                counts += np.bincount(feature_buckets(split(data, offsets))[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for r in df.select(text).mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket's share in ``target`` passes that in ``corpus``, rounded down."""
    s_all, t_all = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(map(float, corpus), map(float, target))], np.int64)


def noise(doc_id: object, seed: int) -> int:
    """Thousandths of a Gumbel variable that depends on the id and the seed alone, rounded down."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def with_scores(docs: DataFrame, gain: np.ndarray, doc_id: str = "doc_id", text: str = "text", seed: int = 7) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)
    names = [doc_id, "n_words", "n_features", "weight", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Splitter("symbol")
        for batch in batches:
            for row, data, offsets in texts_in_slices(batch.column(1)):
                words = split(data, offsets)
                texts, buckets = feature_buckets(words)
                n = np.bincount(texts, minlength=len(words.count))
                total = np.bincount(texts, shared.value[buckets], len(n)).astype(np.int64)  # whole numbers, exact in doubles
                weight = total // np.maximum(n, 1)
                ids = batch.column(0).slice(row, len(n))
                score = weight + np.array([noise(i, seed) for i in ids.to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x) for x in (words.count, n, weight, score))], names=names)

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"`{doc_id}` {kind}, " + ", ".join(f"{n} bigint" for n in names[1:]))


def smallest(keys: DataFrame, k: int, pivots: int = 32) -> DataFrame:
    """The ``k`` smallest rows of ``keys``, or all if there are fewer; its rows all differ and hold no nulls."""
    key = F.struct(*keys.columns)
    value = lambda row: F.struct(*(F.lit(x).cast(kind).alias(c) for x, (c, kind) in zip(row, keys.dtypes)))
    left = keys
    while k > 0:
        picked = sorted(tuple(r) for r in left.orderBy(F.rand()).limit(pivots).collect())
        known = F.array(*map(value, picked))
        # Even cells lie between pivots, odd ones hold a pivot alone.
        cell = 2 * F.size(F.filter(known, lambda p: p < key)) + F.array_contains(known, key).cast("int")
        counts = {r["cell"]: r["count"] for r in left.groupBy(cell.alias("cell")).count().collect()}
        at = 0
        while at <= 2 * len(picked) and k > counts.get(at, 0):
            k -= counts.get(at, 0)
            at += 1
        if at > 2 * len(picked):
            return keys
        if at % 2:
            return keys.where(key <= value(picked[at // 2]))
        if at:
            left = left.where(key > value(picked[at // 2 - 1]))
        if at < 2 * len(picked):
            left = left.where(key < value(picked[at // 2]))
    return keys.limit(0)


def numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in the given order, sorted in ranges rather than in one task."""
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "ranked-rows")
    part = F.shiftright("place", 33)  # the number of the task that wrote the row
    starts = placed.groupBy(part.alias("part")).agg(F.min("place").alias("least"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = starts.select("part", "least", before.alias("before"))
    return placed.join(F.broadcast(starts), part == F.col("part")).withColumn("rank", F.col("before") + F.col("place") - F.col("least") + 1).select(*rows.columns, "rank")


def draw(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs``; ``rank`` is null where it isn't drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn towards the texts of ``target``, the highest scores
    first, ties by the smaller id.
    """
    gain = gains(bucket_counts(docs, text), bucket_counts(target, text))
    # Written first, so that the row numbers, which settle ties of repeated ids, stay the same in every later step.
    scored = stored(with_scores(docs, gain, doc_id, text, seed).withColumn("row", F.monotonically_increasing_id()), "importance-scores")
    long_enough = scored.where(F.col("n_words") >= least_words)
    none = F.lit(0).cast(scored.schema[doc_id].dataType)
    keys = long_enough.select((-F.col("score")).alias("a"), F.col(doc_id).isNull().alias("b"), F.coalesce(doc_id, none).alias("c"), F.col("row").alias("d"))
    drawn = smallest(keys, long_enough.count() * percent // 100)
    ranks = numbered(drawn, [F.col(c) for c in "abcd"]).select(F.col("d").alias("row"), "rank")
    return scored.join(ranks, "row", "left").select(doc_id, "n_features", "weight", "score", "rank")
