"""Finds benchmark text inside documents through winnowed fingerprints.

A window is ``window`` consecutive words of a benchmark item (an item of
fewer words is one window).  Its fingerprint is the smallest hash among its
``gram``-word grams.  The same rule picks the same fingerprint wherever the
window stands, so every shared run of ``window`` words shares a fingerprint,
and neighbouring windows mostly share theirs.

1. The items' windows and fingerprints become a table, and their fingerprints
   a bitmap of fixed size.
2. One pass over the documents keeps fingerprints whose bit is set and extends
   each to the windows it stands for.  Clean documents send nothing on.
3. A join on fingerprint and words confirms the windows exactly.  A larger
   benchmark only lets more unconfirmed windows reach this join.

Defined results: null or wordless texts have no words and no hits; repeated
document rows are judged one by one; repeated items count once by their id, and
a null id counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.hash_filter import hash_filter, may_hold
from bazaar.llm.storage import stored
from bazaar.llm.words import Splitter, Words, mix, texts_in_slices

_WINDOWS = "array<struct<print: bigint, first: int, size: int, words: binary>>"
_ARROW_WINDOWS = pa.list_(pa.struct([("print", pa.int64()), ("first", pa.int32()), ("size", pa.int32()), ("words", pa.binary())]))


def fingerprints(words: Words, size: int, gram: int) -> np.ndarray:
    """For each word, the fingerprint of the ``size`` words from it on (meaningless past its text's end)."""
    k = min(gram, size)
    least = words.grams(k)
    grams = least.copy()
    for j in range(1, size - k + 1):
        np.minimum(least[:-j], grams[j:], out=least[:-j])
    return mix(least + np.uint64(size))


def _selected(prints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which windows have a fingerprint whose bit is set; a run of windows with one fingerprint is looked up once."""
    if not len(prints):
        return np.zeros(0, bool)
    new = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
    return np.repeat(may_hold(bits, prints[new]), np.diff(np.append(new, len(prints))))


def _windows(df: DataFrame, key: str, text: str, window: int, gram: int, sizes: list[int] | None = None, bits=None) -> DataFrame:
    """(key, n_words, windows) a row: all windows of an item, or a document's windows whose fingerprint is in ``bits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Splitter("symbol")
        for batch in batches:
            for row, data, offsets in texts_in_slices(batch.column(1)):
                words = split(data, offsets)
                left, count = words.left(), words.count
                found: list[list[tuple]] = [[] for _ in count]
                for size in sizes if sizes is not None else sorted(set(np.minimum(count, window).tolist()) - {0}):
                    prints = fingerprints(words, size, gram)
                    at = left >= size
                    if bits is not None:
                        at &= _selected(prints, bits.value)
                    else:
                        at &= np.repeat(np.minimum(count, window) == size, count)
                    at = np.flatnonzero(at)
                    texts = np.searchsorted(words.first, at, side="right") - 1
                    for i, t, p in zip(at.tolist(), texts.tolist(), prints[at].view(np.int64).tolist()):
                        found[t].append((p, i - int(words.first[t]), size, words.text(i, size)))
                names = ("print", "first", "size", "words")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(count)), pa.array(count, pa.int64()), pa.array([[dict(zip(names, x)) for x in f] for f in found], _ARROW_WINDOWS)],
                    names=[key, "n_words", "windows"],
                )

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_words bigint, windows {_WINDOWS}")


def benchmark_hits(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", window: int = 10, gram: int = 5, short_items: bool = True) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any benchmark window) and ``items``.

    ``items`` lists, sorted as strings, the ids of the benchmark items with a
    window in the document.  ``gram`` must not exceed ``window``.  Items of
    fewer words than a window are looked for only with ``short_items``.
    """
    spark = docs.sparkSession
    known = _windows(items, item_id, text, window, gram).select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.explode("windows").alias("w"))
    if not short_items:
        known = known.where(F.col("w.size") == window)
    known = stored(known.groupBy("w.print", "w.words").agg(F.collect_set("item").alias("items"), F.first("w.size").alias("size")), "benchmark-windows")
    sizes = [r.size for r in known.select(F.col("size").alias("size")).distinct().collect()]  # from 1 to window
    bits = spark.sparkContext.broadcast(hash_filter(known, "print"))
    seen = _windows(docs, doc_id, text, window, gram, sorted(sizes), bits)
    seen = stored(seen.withColumn("row", F.monotonically_increasing_id()), "document-windows")

    spans = seen.select("row", F.explode("windows").alias("w")).select("row", "w.*")
    hits = spans.join(known.select("print", "words", "items"), ["print", "words"]).groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("first", "size"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("stop")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["first"] + s["size"] - F.greatest(a["stop"], s["first"]))).alias("n"),
            F.greatest(a["stop"], s["first"] + s["size"]).alias("stop"),
        ),
        lambda a: a["n"],
    )
    return (
        seen.select("row", doc_id, "n_words")
        .join(hits.select("row", covered.alias("n_hit"), "items"), "row", "left")
        .select(doc_id, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )
