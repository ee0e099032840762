"""Removes blocks of lines that stand elsewhere in the corpus too.

The unit is a chunk: from some line on, as many lines as it takes to have two
with words and ``LEAST_WORDS`` words in all.  So two closing braces or a short
greeting are no chunk, however often they occur.  Where a chunk may start
depends on a rolling hash of its own lines, never on what stands around it:
a shared block has the same chunks wherever it stands.

1. One pass counts the hashes of all chunks.  Those found twice become a bitmap
   of fixed size.
2. A second pass sends on only the chunks whose bit is set, with their text.
3. Grouping and joining on that text compares the bytes.  Of equal chunks the
   first, by document id and line, stays.
4. Of the others those go that share no line with a chunk that stays.  So
   whatever goes still stands somewhere else, in one piece.

Chunks of up to 11 lines start at every line with words.  Of those with more,
and so shorter, lines only some start, or their texts would overlap many times
over: those whose hash is the smallest of a few neighbours.  A block of such
lines may keep a few at its ends.

Defined results: null texts stay null; blank lines inside a chunk belong to it,
those at a text's start or end go with the line next to them; rows that repeat a
document id and its text are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.hash_filter import hash_filter, may_hold
from bazaar.llm.lines import without_lines
from bazaar.llm.storage import stored
from bazaar.llm.words import Powers, mix, smallest_of_a_stretch

LEAST_WORDS = 30
#: A chunk of so many lines, or up to twice as many, starts at every line; one of more has as many neighbours as it has times so many lines.
_LINES = 6
_RANGES = "array<struct<first: int, n: int>>"


def chunks(lines: list[str], powers: Powers, least_words: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first line, last line, hash) of every chunk in a text."""
    words = np.array([len(line.split()) for line in lines])
    held = np.flatnonzero(words)
    total = np.concatenate([[0], np.cumsum(words)])
    first = held[:-1][total[held[:-1]] + least_words <= total[-1]]
    if not len(first):
        return first, first, first.astype(np.uint64)
    at = np.arange(len(first))
    last = np.maximum(np.searchsorted(total, total[first] + least_words) - 1, held[at + 1])
    up, down = powers.upto(len(lines))
    rolling = np.zeros(len(lines) + 1, np.uint64)
    np.cumsum(np.array([xxhash.xxh3_64_intdigest(line) for line in lines], np.uint64) * up, out=rolling[1:])
    hashes = mix((rolling[last + 1] - rolling[first]) * down[first])
    size = np.searchsorted(held, last) - at + 1
    stretch = np.maximum(1, size // _LINES)
    starts = np.any([(stretch == n) & smallest_of_a_stretch(hashes, n) for n in np.unique(stretch).tolist()], axis=0)
    return first[starts], last[starts], hashes[starts]


def _chunk_rows(df: DataFrame, key: str, text: str, least_words: int, repeated=None) -> DataFrame:
    """The hash of every chunk; given the filter ``repeated``, only possible repeats, with their place and text."""
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                rows, places, texts, found = [], [], [], [np.zeros(0, np.uint64)]
                for row, value in enumerate(part.column(1)):
                    lines = (value.as_py() or "").split("\n")
                    first, last, hashes = chunks(lines, powers, least_words)
                    if repeated is None:
                        found.append(hashes)
                        continue
                    passed = may_hold(repeated.value, hashes)
                    found.append(hashes[passed])
                    if passed.any():  # the first and the last line with words
                        begin, end = (next(i for i in r if lines[i].strip()) for r in (range(len(lines)), range(len(lines) - 1, -1, -1)))
                    for a, b in zip(first[passed].tolist(), last[passed].tolist()):
                        rows.append(row)
                        texts.append("\n".join(lines[a : b + 1]))
                        start, stop = 0 if a <= begin else a, len(lines) if b >= end else b + 1
                        places.append((start, stop - start))
                hashes = pa.array(np.concatenate(found).view(np.int64))
                if repeated is None:
                    yield pa.RecordBatch.from_arrays([hashes], names=["hash"])
                    continue
                place = [pa.array([p[i] for p in places], pa.int32()) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows, pa.int64())), hashes, *place, pa.array(texts, pa.string())], names=[key, "hash", "first", "n", "chunk"])

    return df.select(key, text).mapInArrow(run, "hash bigint" if repeated is None else f"`{key}` {kind}, hash bigint, first int, n int, chunk string")


def _free(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, cuts, kept) to (key, cuts): the cuts that share no line with what is kept."""
    for batch in batches:
        left = []
        for cuts, kept in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            lines = np.zeros(max(r["first"] + r["n"] for r in (*cuts, *kept)) + 2, np.int64)
            for r in kept:
                lines[r["first"] + 1] += 1
                lines[r["first"] + r["n"] + 1] -= 1
            before = np.cumsum(np.cumsum(lines) > 0)  # kept lines up to each line
            left.append([r for r in cuts if before[r["first"] + r["n"]] == before[r["first"]]])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(left, batch.column(1).type)], names=[batch.schema.names[0], "cuts"])


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, first, n): the line ranges to remove."""
    counts = _chunk_rows(docs, doc_id, text, least_words).groupBy("hash").count().where("count > 1")
    repeated = docs.sparkSession.sparkContext.broadcast(hash_filter(counts, "hash"))
    found = stored(_chunk_rows(docs, doc_id, text, least_words, repeated), "line-chunks")
    place = F.struct(F.col(doc_id).alias("doc"), "first", "n")
    groups = found.groupBy("hash", "chunk").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept != last")
    # Written first, so that Spark can broadcast it, or split the places of a very frequent chunk over tasks.
    groups = stored(groups.select("hash", "chunk", "kept"), "repeated-chunks")
    lines = found.join(groups, ["hash", "chunk"]).select(doc_id, F.struct("first", "n").alias("lines"), (place == F.col("kept")).alias("stays"))
    listed = lambda which: F.collect_set(F.when(which, F.col("lines")))
    per_doc = lines.groupBy(doc_id).agg(listed(~F.col("stays")).alias("cuts"), listed(F.col("stays")).alias("kept")).where(F.size("cuts") > 0)
    kind = docs.schema[doc_id].dataType.simpleString()
    free = per_doc.mapInArrow(_free, f"`{doc_id}` {kind}, cuts {_RANGES}")
    return free.select(doc_id, F.explode("cuts").alias("cut")).select(doc_id, "cut.first", "cut.n")


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with every repeated chunk of lines cut from ``text`` but its first place."""
    return without_lines(docs, repeated_lines(docs, doc_id, text, least_words), doc_id, text)
