"""Finds texts whose sets of word shingles are alike, without comparing all pairs.

Texts with the same set are one text from the start.  MinHash bands send
alike sets to common keys: with 32 bands of 4 values, two sets of similarity
0.8 share no key once in 20 million pairs, and similarity 0.2 shares one in
20.  Texts under a key are compared exactly; of keys with the same members one
is enough.  A key with so many texts that a task could not hold their sets is
cut into parts, and every pair of parts meets in a task of its own.

Comparing texts in a task yields links that connect whatever is connected
there, at most one for each text, so a group of thousands of near copies sends
thousands of links on and not millions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.components import connected_components
from bazaar.llm.hash_filter import hash_filter, listed, may_hold
from bazaar.llm.storage import stored
from bazaar.llm.words import Splitter, mix, texts_in_slices

#: Shingles that one comparison task holds at most, unless two texts alone have more.
TASK_SHINGLES = 2_000_000
#: Links the sets of a group: takes sets in order and yields pairs of positions.
Linker = Callable[[list[np.ndarray]], Iterator[tuple[int, int]]]


class Bands:
    """MinHash keys of a set: ``bands`` keys, each made of ``rows`` minima."""

    def __init__(self, bands: int, rows: int) -> None:
        self.bands, self.rows = bands, rows
        self.factors = np.random.default_rng(11).integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.band = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), 0xFFFFFFFF, np.uint32)
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        for i in range(0, len(values), 2048):
            np.minimum(least, (values[i : i + 2048, None] * self.factors).min(axis=0), out=least)
        keys = self.band.copy()
        for column in least.reshape(self.bands, self.rows).T:
            keys = mix(keys + column)
        return keys


def signatures(df: DataFrame, key: str, text: str = "text", bands: int = 32, rows: int = 4, words: int = 5) -> DataFrame:
    """(key, n_shingles, same, keys) of every row: set size, a digest equal for equal sets, and the band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, banded = Splitter("space"), Bands(bands, rows)
        for batch in batches:
            for row, data, offsets in texts_in_slices(batch.column(1)):
                sets = split(data, offsets).shingles(words)
                keys = [banded.keys(s) if len(s) else s for s in sets]
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                flat = np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)
                columns = [
                    batch.column(0).slice(row, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "n_shingles", "same", "keys"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_shingles bigint, same binary, keys array<bigint>")


def _repeated_keys(sets: DataFrame) -> DataFrame:
    """(id, n_shingles, key) of ``sets`` for the keys that several ids may have; the rest is most of them."""
    counts = sets.select(F.explode("keys").alias("key")).groupBy("key").count().where("count > 1")
    bits = sets.sparkSession.sparkContext.broadcast(hash_filter(counts, "key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(2)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(keys.offsets.to_numpy()))
            keys = keys.flatten().to_numpy()
            kept = may_hold(bits.value, keys.view(np.uint64))
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(rows[kept])) for c in batch.columns[:2]), pa.array(keys[kept])], names=["id", "n_shingles", "key"])

    kind = sets.schema["id"].dataType.simpleString()
    return sets.select("id", "n_shingles", "keys").mapInArrow(run, f"id {kind}, n_shingles bigint, key bigint")


def shared_keys(sets: DataFrame) -> DataFrame:
    """(task, id): which texts to compare in which task, from ``sets`` (id, n_shingles, keys) without equal sets."""
    keys = stored(_repeated_keys(sets), "shared-keys")
    members = (F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
    groups = keys.groupBy("key").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), *members).where("n > 1")
    groups = groups.groupBy("n", "shingles", "x", "y").agg(F.min("key").alias("key"))
    parts = F.ceil(F.least(2 * F.col("shingles") / TASK_SHINGLES, F.col("n") / 2.0)).cast("int")
    groups = groups.select("key", F.when(F.col("shingles") <= TASK_SHINGLES, 1).otherwise(F.greatest(parts, F.lit(2))).alias("parts"))
    rows = keys.select("id", "key").join(groups, "key").withColumn("part", F.pmod(F.xxhash64("id", F.lit(2)), "parts").cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("part"))
    rows = rows.withColumn("other", F.explode(F.when(F.col("parts") == 1, F.array("part")).otherwise(others)))
    return rows.select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("task"), "id")


def linked(texts: DataFrame, linker: Linker, words: int = 5) -> DataFrame:
    """(a, b): links among the ``texts`` (task, id, text) of each task, as ``linker`` finds them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Splitter("space")
        task, ids, sets, of = None, [], [], pa.int64()

        def links() -> pa.RecordBatch:
            pairs = [(ids[i], ids[j]) for i, j in linker(sets)] if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], of) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            of, tasks, own = batch.column(1).type, batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for row, data, offsets in texts_in_slices(batch.column(2)):
                for i, shingles in enumerate(split(data, offsets).shingles(words), row):
                    if tasks[i] != task:
                        if sets:
                            yield links()
                        task, ids, sets = tasks[i], [], []
                    ids.append(own[i])
                    sets.append(shingles)
        if sets:
            yield links()

    kind = texts.schema["id"].dataType.simpleString()
    spread = texts.select("task", "id", "text").repartition("task").sortWithinPartitions("task", "id")
    return spread.mapInArrow(run, f"a {kind}, b {kind}")


def overlaps(codes: np.ndarray, starts: np.ndarray, one: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """How many of the codes ``one`` each set holds; ``starts`` cuts ``codes`` into sets, ``marked`` is all False."""
    marked[one] = True
    held = np.add.reduceat(marked[codes], starts, dtype=np.int64)
    marked[one] = False
    return held


class Forest:
    """Which positions are connected so far."""

    def __init__(self, n: int) -> None:
        self.label = np.arange(n)

    def join(self, i: int, j: int) -> bool:
        """Connect ``i`` and ``j``; whether they were apart."""
        a, b = self.label[i], self.label[j]
        if a != b:
            self.label[self.label == max(a, b)] = min(a, b)
        return a != b


def alike(texts: DataFrame, linker: Linker, bands: int = 32, rows: int = 4, words: int = 5) -> DataFrame:
    """(id, n_shingles, component) of every row of ``texts`` (id, text), which is read twice.

    An id may be of any type with an order.  ``component`` is the smallest id that ``linker``'s links and equal sets lead
    to.  Texts without words have no shingles and link to nothing.
    """
    every = stored(signatures(texts, "id", bands=bands, rows=rows, words=words), "shingle-sets")
    first = every.where("n_shingles > 0").groupBy("same").agg(F.min("id").alias("first"))
    copies = every.select("id", "n_shingles", "same").join(first, "same", "left")
    copies = stored(copies.select("id", "n_shingles", F.coalesce("first", "id").alias("first")), "shingle-copies")
    distinct = every.where("n_shingles > 0").join(copies.where("id = first").select("id"), "id", "left_semi")
    tasks = stored(shared_keys(distinct), "shingle-tasks")
    links = linked(tasks.join(listed(texts, "id", tasks), "id"), linker, words)
    found = connected_components(links).select(F.col("id").alias("first"), "component")
    return copies.join(found, "first", "left").select("id", "n_shingles", F.coalesce("component", "first").alias("component"))
