"""Benchmark hits against a brute-force search for every window at every place."""

import os
import random
import re

from bazaar.llm.decontamination import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, window=10):
    known = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            known.setdefault(tuple(w[i : i + window]), set()).add(str(item))
    sizes = {len(k) for k in known}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (k := tuple(w[i : i + size])) in known:
                    hit.update(range(i, i + size))
                    found |= known[k]
        yield doc, len(w), len(hit), sorted(found)


def compare(spark, docs, items):
    left = spark.createDataFrame([(d, t, "x", 7) for d, t in docs], "doc_id long, text string, items string, row int")
    right = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, n_words int")
    got = sorted(tuple(r) for r in benchmark_hits(left, right).collect())
    assert got == sorted(brute(docs, items))


def test_made_up_rows(spark):
    rng = random.Random(3)
    vocabulary = ["the", "of", "Sum", "ä9", "x-y", "area,", "plus", "is", "12"]
    some = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, some(rng.randrange(3, 40))) for i in range(12)] + [(3, None), (4, ""), (5, "..."), (6, "Lone"), (10, "two words"), (10, "two words")]
    docs = [(i, some(rng.randrange(0, 120)) + "\n" + rng.choice(items[:12])[1] * (i % 2)) for i in range(40)]
    docs += [(100, None), (101, ""), (102, "?!"), (103, "lone " * 30000), (104, items[0][1].upper()), (104, items[0][1].upper())]
    compare(spark, docs, items)
    compare(spark, docs, [])
    compare(spark, [], items)


def test_short_items_and_items_without_id(spark):
    docs = spark.createDataFrame([(1, "A trip to Paris"), (2, "one two three four five six seven eight nine ten eleven")], "doc_id int, text string")
    items = spark.createDataFrame([(7, "Paris"), (None, "two three four five six seven eight nine ten eleven")], "item_id int, text string")
    found = lambda **how: {r.doc_id: (r.n_hit, r["items"]) for r in benchmark_hits(docs, items, **how).collect()}
    assert found() == {1: (1, ["7"]), 2: (10, [""])}
    assert found(short_items=False) == {1: (0, []), 2: (10, [""])}


def test_whole_table(spark, tables_root):
    read = lambda t: [(r[0], r[1]) for r in spark.read.parquet(os.path.join(tables_root, "sf0.01", f"{t}.parquet")).select("doc_id" if t == "documents" else "item_id", "text").collect()]
    compare(spark, read("documents"), read("benchmark"))
