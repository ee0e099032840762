"""Document statistics against a plain count, and the outlier verdicts on held-out labels."""

import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from bazaar.llm import quality, queries

NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often, hit = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            hit.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)]


def test_statistics(spark):
    rng = random.Random(1)
    texts = [None, "", " \n ", "one", "a b c d e", "a b c d e a b c d e", "é\x85ü | x\nx\n\nx\r\nx", "to be " * 20000]
    texts += [" ".join(rng.choice("ab#é\n") * rng.randrange(1, 3) for _ in range(rng.randrange(60))) for _ in range(60)]
    df = spark.createDataFrame([(i, t, "was there") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    for r in quality.with_statistics(df).collect():
        assert [r[n] for n in NAMES] == counts(texts[r.doc_id])


def test_whole_table(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    rows = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()
    assert len(rows) == len(docs)
    for d in docs:
        r, want = rows[d.doc_id], counts(d.text)
        assert [r[n] for n in NAMES] == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0]) and not (r.base_failed and r.kept)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    judged = [(labels[i], r.kept) for i, r in rows.items() if i in labels and r.n_words >= 10]
    good, bad = [k for q, k in judged if q == 1], [k for q, k in judged if q == 0]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.05 * len(bad)


def test_few_or_odd_peers(spark):
    made = [(i, "clean words stand here in quiet order today and now " + str(i), None if i % 2 else "en", "s" if i % 3 else None) for i in range(30)]
    df = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    stats = quality.with_statistics(df)
    assert quality.judge(stats, quality.fit_peers(stats)).where("kept").count() == 30
    assert quality.judge(stats, quality.fit_peers(stats, least=2)).where("kept").count() == 30
    none = stats.where(F.lit(False))
    assert quality.judge(none, quality.fit_peers(none)).count() == 0


def least_determinant(x, starts=300):
    """Logarithm of the least determinant over many random starts, each followed until it stays."""
    rng, best = np.random.default_rng(3), np.inf
    floors = np.diag(quality._FLOORS**2)
    for _ in range(starts):
        near, last = x[rng.choice(len(x), 7, replace=False)], np.inf
        while True:
            spread = np.cov(near.T, bias=True) * quality.CONSISTENCY + floors
            det = np.linalg.slogdet(spread)[1]
            r = x - near.mean(0)
            if len(near) > 7 and det >= last - 1e-9:
                break
            last = det if len(near) > 7 else np.inf
            d = np.einsum("ij,jk,ik->i", r, np.linalg.inv(spread), r)
            near = x[d <= np.sort(d)[(len(x) + 1) // 2 - 1]]
        best = min(best, last)
    return best


def test_estimate_reaches_the_least_determinant(spark):
    """Made-up texts, two fifths of them junk of one kind."""
    rng = random.Random(5)
    word = lambda junk: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) + (rng.choice("#|$") * 3 if junk else rng.choice(["", "", "", ",", "."]))
    texts = [(i, " ".join(word(i % 5 < 2) for _ in range(rng.randrange(60, 200))), "en", "web") for i in range(400)]
    stats = quality.with_statistics(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")).cache()
    fits = quality.fit_peers(stats)
    inverse = np.array(fits.first().fit[6:]).reshape(6, 6)
    x = np.array([list(r) for r in stats.select(*quality.features()).collect()], float)
    assert -np.linalg.slogdet(inverse)[1] <= least_determinant(x) + 0.02
    kept = {r.doc_id for r in quality.judge(stats, fits).where("kept").collect()}
    assert not any(i % 5 < 2 for i in kept) and len(kept) >= 0.97 * 240
