"""Finds paragraphs that stand in several places of a corpus, also with small changes.

A paragraph is a line of at least ``min_words`` words.  Equal paragraphs count
as one; the others meet under MinHash bands, 14 keys of 3 minima each, which
find 99.99 % of the pairs of similarity 0.8.  Paragraphs under a key are
compared exactly, and the connected ones form a group, whose first paragraph,
by document id and line, stays.

Long paragraphs may share a passage and still have a low similarity.  So every
stretch of neighbouring words also has a MinHash key of its own, the smallest
hash of its 5-word shingles, and the ``PASSAGE`` words from that shingle on are
compared across documents.  A run of 50 words that stands in two documents
always holds such a passage, wherever it stands and however lines break it.

A shorter line, such as a greeting, repeats by chance and means nothing.  Texts
that consist of such lines alone are compared as a whole, from ``SHORTEST``
words on, so copies of them are found too.

Defined results: null and empty texts have no paragraphs or passages; rows that
repeat a document id and its text are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm import near_sets
from bazaar.llm.hash_filter import hash_filter, may_hold
from bazaar.llm.lines import without_lines
from bazaar.llm.storage import stored
from bazaar.llm.words import Splitter, Words, smallest_of_a_stretch, texts_in_slices

#: Words of a passage that must be equal, and the places a key is the smallest of; one less than their sum is the run surely found.
PASSAGE, STRETCH = 38, 13
#: Words of the shortest paragraph, and of the shortest text of shorter lines: one shingle.
MIN_WORDS, SHORTEST = 20, 5


def pair_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Positions of sets with enough similarity, skipping pairs that earlier links connect."""
    size = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(size)[:-1]])
    marked, forest = np.zeros(codes.max() + 1, bool), near_sets.Forest(len(sets))
    for i in range(len(sets) - 1):
        if (forest.label[i:] == forest.label[i]).all():
            continue
        own = codes[starts[i] : starts[i] + size[i]]
        common = near_sets.overlaps(codes[starts[i] :], starts[i:] - starts[i], own, marked)
        for j in np.flatnonzero(100 * common >= percent * (size[i:] + size[i] - common)) + i:
            if forest.join(i, int(j)):
                yield i, int(j)


def repeated_paragraphs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, percent: int = 80) -> DataFrame:
    """(doc_id, line, n_shingles, first_doc_id, first_line, removed) of every paragraph that stands in several places.

    ``first_doc_id`` and ``first_line`` name the one of its group that stays;
    ``removed`` is false for that one alone.
    """
    lines = docs.select(F.col(doc_id).alias("doc"), F.posexplode(F.split(F.col(text), "\n", -1)).alias("line", "text"))
    lines = lines.where(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= min_words)
    found = near_sets.alike(lines.select(F.struct("doc", "line").alias("id"), "text"), lambda sets: pair_links(sets, percent), bands=14, rows=3)
    found = stored(found, "paragraph-groups")
    groups = found.groupBy("component").agg(F.max("id").alias("last")).where("component != last")
    return found.join(groups, "component").select(
        F.col("id.doc").alias(doc_id),
        F.col("id.line").alias("line"),
        "n_shingles",
        F.col("component.doc").alias(f"first_{doc_id}"),
        F.col("component.line").alias("first_line"),
        (F.col("id") != F.col("component")).alias("removed"),
    )


def repeated_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, percent: int = 80, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, line, word, n_words, n_shingles, first_doc_id, first_line, removed) of every whole text that stands in several documents.

    Only texts of at least ``shortest`` words without a line of ``min_words``
    are compared, as paragraphs cover the others.  ``line``, ``word`` and
    ``first_line`` are 0, where the text starts.
    """
    n_words = F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))
    paragraph = rf"(?:[^\x20\x09-\x0D]++[\x20\x09\x0B-\x0D]++){{{min_words - 1}}}[^\x20\x09-\x0D]"
    whole = docs.where(~F.col(text).rlike(paragraph)).select(F.struct(F.col(doc_id).alias("doc"), n_words.alias("n")).alias("id"), F.col(text).alias("text"))
    found = near_sets.alike(whole.where(F.col("id.n") >= shortest), lambda sets: pair_links(sets, percent), bands=14, rows=3)
    found = stored(found, "text-groups")
    groups = found.groupBy("component").agg(F.max("id").alias("last")).where("component.doc != last.doc")
    return found.join(groups, "component").select(
        F.col("id.doc").alias(doc_id),
        F.lit(0).alias("line"),
        F.lit(0).alias("word"),
        F.col("id.n").alias("n_words"),
        "n_shingles",
        F.col("component.doc").alias(f"first_{doc_id}"),
        F.lit(0).alias("first_line"),
        (F.col("id") != F.col("component")).alias("removed"),
    )


def passage_starts(words: Words) -> np.ndarray:
    """The words at which a passage starts: those whose shingle is the smallest of a stretch."""
    fits = words.left() >= PASSAGE
    shingles = np.where(fits, words.grams(5), np.uint64(0xFFFFFFFFFFFFFFFF))
    return np.flatnonzero(fits & smallest_of_a_stretch(shingles, STRETCH))


def _passages(df: DataFrame, key: str, text: str, repeated=None) -> DataFrame:
    """The hash of each text's different passages; given the filter ``repeated``, every place of possible repeats."""
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Splitter("space")
        for batch in batches:
            for row, data, offsets in texts_in_slices(batch.column(1)):
                words = split(data, offsets)
                at = passage_starts(words)
                hashes = words.grams(PASSAGE)[at]
                texts = np.searchsorted(words.first, at, side="right") - 1
                if repeated is None:
                    order = np.lexsort((hashes, texts))
                    hashes, texts = hashes[order], texts[order]
                    new = np.ones(len(order), bool)
                    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
                    yield pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64))], names=["hash"])
                    continue
                passed = may_hold(repeated.value, hashes)
                at, hashes, texts = at[passed], hashes[passed], texts[passed]
                breaks = np.flatnonzero(data == 0x0A)
                lines = np.searchsorted(breaks, words.start[at]) - np.searchsorted(breaks, offsets[texts])
                places = [pa.array(lines, pa.int32()), pa.array(at - words.first[texts], pa.int32()), pa.array(hashes.view(np.int64))]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + texts)), *places], names=["doc", "line", "word", "hash"])

    return df.select(key, text).mapInArrow(run, "hash bigint" if repeated is None else f"doc {kind}, line int, word int, hash bigint")


def repeated_passages(docs: DataFrame, removed: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, line, word, n_words, first_doc_id, removed) of every passage that stands in several documents.

    Passages in the paragraphs ``removed`` (doc_id, line) don't count.  Those
    that overlap and first stand in the same document are one.  ``word`` is its
    first word, counted from the text's start, and ``line`` the line it is in.
    Which keys the last words of a shared run have depends on what follows, so
    of three documents the last two may share a few more passages.  Cutting the
    ``removed`` ones still leaves every word in an earlier document.
    """
    counts = _passages(docs, doc_id, text).groupBy("hash").count().where("count > 1")
    repeated = docs.sparkSession.sparkContext.broadcast(hash_filter(counts, "hash"))
    cut = removed.select(F.col(doc_id).alias("doc"), "line")
    places = stored(_passages(docs, doc_id, text, repeated).join(cut, ["doc", "line"], "left_anti"), "passages")
    doc = F.struct("doc")
    groups = places.groupBy("hash").agg(F.min(doc).alias("first"), F.max(doc).alias("last")).where("first != last")
    # Written first, so that Spark can broadcast it, or split the places of a very frequent passage over tasks.
    groups = stored(groups.select("hash", "first"), "passage-groups")
    found = places.join(groups, "hash").select("doc", "line", "word", "first")
    near = Window.partitionBy("doc", "first").orderBy("word")
    new = F.coalesce(F.col("word") > F.lag("word").over(near) + PASSAGE, F.lit(True))
    found = found.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(near))
    runs = found.groupBy("doc", "first", "run").agg(F.min("line").alias("line"), F.min("word").alias("word"), F.max("word").alias("end"))
    return runs.select(
        F.col("doc").alias(doc_id),
        "line",
        "word",
        (F.col("end") - F.col("word") + PASSAGE).alias("n_words"),
        F.col("first.doc").alias(f"first_{doc_id}"),
        (doc != F.col("first")).alias("removed"),
    )


def remove_repeated_paragraphs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with every repeated paragraph cut but the first of its group."""
    cuts = repeated_paragraphs(docs, doc_id, text, **options).where("removed")
    return without_lines(docs, cuts.select(doc_id, F.col("line").alias("first"), F.lit(1).alias("n")), doc_id, text)
