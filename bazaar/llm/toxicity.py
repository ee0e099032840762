"""Scores texts for toxicity with a linear classifier over character n-grams.

Insults show in short runs of characters, also inside made-up words, with
other endings or in another language.  So a text's features are its runs of
``SIZES`` characters, by how often they stand in a thousand characters.

1. Over the labelled texts, every n-gram gets its naive Bayes log-count ratio:
   how much more often toxic texts hold it than others.  N-grams that hardly
   tell the two apart are left out.
2. A logistic regression learns from the remaining ones, each scaled by its
   ratio: a telling n-gram needs little weight, so the penalty on weights hits
   the accidental ones.
3. The model is one array of fixed size.  Every text of a corpus is scored by
   looking its n-grams up there.

A-Z are lower-cased, and everything in ASCII but letters and digits counts as
a space.

Defined results: null and empty texts have no n-grams and score as the model's
intercept says; labelled rows without a text count as empty, those without a
label don't count; repeated rows count each; where only one label occurs, or
none, every text gets the same score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import stored
from bazaar.llm.words import mix, separators, texts_in_slices

#: Lengths of the n-grams, in characters.
SIZES = (4, 5, 6)
#: N-grams are told apart by so many bits of their hash.
BITS = 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    """The weight of every n-gram by its hash, and what a text without any gets."""

    weights: np.ndarray
    intercept: float


class Grams:
    """Cuts texts into hashed n-grams."""

    def __init__(self) -> None:
        fold = np.where(separators("symbol"), 0x20, np.arange(256)).astype(np.uint8)
        fold[0x41:0x5B] = np.arange(0x61, 0x7B)
        self.fold = fold

    def __call__(self, data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, slot, strength) of every different n-gram whose slot is ``wanted``, by text; ``data`` holds UTF-8.

        The strength grows with the logarithm of the n-gram's rate; short texts count as a little longer.
        """
        raw = self.fold[data].tobytes()
        texts = [f" {raw[a:b].decode(errors='replace')} " for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
        ends = np.cumsum([len(t) for t in texts])
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(chars))
        hashes, done, found = np.zeros(len(chars), np.uint64), 0, []
        for size in SIZES:
            for j in range(done, size):
                hashes *= _STEP
                hashes[: max(0, len(chars) - j)] += chars[j:]
            done = size
            slots = mix(hashes + np.uint64(size)) >> np.uint64(64 - BITS)
            at = np.flatnonzero(wanted[slots] & (left >= size))
            found.append(np.searchsorted(ends, at, side="right").astype(np.uint64) << np.uint64(BITS) | slots[at])
        different, count = np.unique(np.concatenate(found), return_counts=True)
        text = (different >> np.uint64(BITS)).astype(np.int64)
        return text, (different & np.uint64((1 << BITS) - 1)).astype(np.int64), np.log1p(1000 * count / (np.diff(ends, prepend=0)[text] + 200))


def _holders(labelled: DataFrame) -> DataFrame:
    """(slot, toxic, other): how many toxic and other texts hold an n-gram; each task sends every slot once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, every, counts = Grams(), np.ones(1 << BITS, bool), np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for row, data, offsets in texts_in_slices(batch.column(0)):
                texts, slots, _ = grams(data, offsets, every)
                for label in (0, 1):
                    counts[label] += np.bincount(slots[toxic[row + texts] == label], minlength=1 << BITS)
        held = np.flatnonzero(counts.any(axis=0))
        for part in np.array_split(held, len(held) // 50_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array(counts[i, part]) for i in (1, 0))], names=["slot", "toxic", "other"])

    return labelled.mapInArrow(run, "slot bigint, toxic bigint, other bigint").groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _vectors(labelled: DataFrame, slots: np.ndarray, ratios: np.ndarray) -> DataFrame:
    """(label, features) of every labelled text: its n-grams among ``slots``, each scaled by its ratio."""
    shared, n = labelled.sparkSession.sparkContext.broadcast((slots, ratios)), len(slots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (slots, ratios), grams, wanted = shared.value, Grams(), np.zeros(1 << BITS, bool)
        wanted[slots] = True
        for batch in batches:
            for row, data, offsets in texts_in_slices(batch.column(0)):
                texts, found, strength = grams(data, offsets, wanted)
                at = np.searchsorted(slots, found)
                ends = pa.array(np.searchsorted(texts, np.arange(len(offsets))).astype(np.int32))
                held = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (at.astype(np.int32), strength * ratios[at])]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(row, len(held[0])).cast(pa.float64()), *held], names=["label", "held", "values"])

    vector = F.udf(lambda held, values: SparseVector(n, held, values), VectorUDT())
    return labelled.mapInArrow(run, "label double, held array<int>, values array<double>").select("label", vector("held", "values").alias("features"))


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", most_texts: int = 200_000, most_grams: int = 5_000, least_holders: int = 5, penalty: float = 0.001) -> Model:
    """Learn from the rows of ``labelled``, whose ``label`` is 1 for toxic texts and 0 for others.

    Of more than ``most_texts`` rows about so many, picked by their text's
    hash, are enough.  The model uses the ``most_grams`` most telling n-grams
    that at least ``least_holders`` texts hold.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("int").alias("label"))
    total = rows.count()
    if total > most_texts:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(total)) < most_texts)
    rows = stored(rows, "labelled-texts")
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    weights = np.zeros(1 << BITS, np.float32)
    if len(n) < 2:
        return Model(weights, math.log((n.get(1, 0) + 1) / (n.get(0, 0) + 1)))
    ratio = F.log((F.col("toxic") + 1) / (n[1] + 2)) - F.log((F.col("other") + 1) / (n[0] + 2))
    counts = _holders(rows).where(F.col("toxic") + F.col("other") >= least_holders)
    # How telling: the ratio against its own noise, which is large where few texts hold the n-gram.
    noise = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
    telling = counts.select("slot", ratio.alias("ratio"), F.abs(ratio / noise).alias("sure")).where("sure > 2")
    best = telling.orderBy(F.desc("sure"), "slot").limit(most_grams).toPandas().sort_values("slot")
    slots, ratios = best["slot"].to_numpy(), best["ratio"].to_numpy()
    if not len(slots):
        return Model(weights, math.log(n[1] / n[0]))
    learner = LogisticRegression(regParam=penalty, standardization=False, maxIter=30, tol=1e-4)
    learned = learner.fit(_vectors(rows, slots, ratios))
    weights[slots] = learned.coefficients.toArray() * ratios
    return Model(weights, float(learned.intercept))


def with_score(df: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """``df`` with the probability from 0 to 1 that ``text`` is toxic; a column named ``score`` is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in df.columns if c != score]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept = shared.value
        grams, wanted = Grams(), weights != 0
        for batch in batches:
            for row, data, offsets in texts_in_slices(batch.column(0)):
                texts, slots, strength = grams(data, offsets, wanted)
                sums = intercept + np.bincount(texts, weights[slots] * strength, len(offsets) - 1)
                own = [c.slice(row, len(sums)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*own, pa.array(1 / (1 + np.exp(-np.clip(sums, -500, 500))))], names=[*kept, score])

    schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept] + [f"`{score}` double"])
    return df.select(F.col(f"`{text}`").alias("_text"), *(F.col(f"`{c}`") for c in kept)).mapInArrow(run, schema)
