import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from bazaar.llm import resampling
from bazaar.llm.words import Splitter

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text):
    """(number of words, buckets of words and pairs), one by one."""
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(x.encode()) % 10_000 for x in [*words, *map(" ".join, zip(words, words[1:]))]]


def expected(docs, target, percent=25, least=20):
    """What ``draw`` should return for (doc_id, text) rows, without ranges, pivots or arrays."""
    rows = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for r in rows for b in r[2]), Counter(b for x in target for b in features(x)[1])
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000))))
    scored = []
    for i, n, found in rows:
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        scored.append((i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    long_enough = sorted((r for r in scored if r[1] >= least), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k for k, r in enumerate(long_enough[: percent * len(long_enough) // 100], 1)}
    return {(i, n, w, score, rank.get(i)) for i, _, n, w, score in scored}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_tables(spark, tables_root, scale):
    docs, target = (spark.read.parquet(f"{tables_root}/{scale}/{t}.parquet") for t in ("documents", "benchmark"))
    got = {tuple(r) for r in resampling.draw(docs, target).collect()}
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])


def test_long_words_hash_like_others():
    text = ("x" * 100_000 + " " + "Ab" * 12 + " " + "c" * 25 + " d").encode()
    words = Splitter("symbol")(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert resampling.feature_buckets(words)[1].tolist() == features(text.decode())[1]


def test_smallest_finds_any_place(spark):
    rows = [(i * 7919 % 500, i % 3) for i in range(500)]
    keys = spark.createDataFrame(rows, "a bigint, b int")
    for k in (0, 1, 2, 250, 499, 500, 900):
        assert sorted(map(tuple, resampling.smallest(keys, k, pivots=3).collect())) == sorted(rows)[:k]


def test_nulls_repeats_and_other_columns(spark):
    long = "one two three " * 10
    rows = [(None, long, 1), (5, long, 2), (5, long, 3), (5, None, 4), (6, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score int")
    got = resampling.draw(docs, spark.createDataFrame([], "text string"), percent=100).collect()
    assert sorted((r.doc_id or 0, r.n_features, r.rank is not None) for r in got) == [(0, 59, True), (5, 0, False), (5, 59, True), (5, 59, True), (6, 0, False)]
    assert sorted(r.rank for r in got if r.rank) == [1, 2, 3]
    assert resampling.draw(docs.limit(0), docs).count() == 0
