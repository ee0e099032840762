"""Near copies, repeated paragraphs and repeated lines against comparisons of all pairs."""

import os
import random
import re

import numpy as np
import pytest

from bazaar.llm import jaccard_join, line_dedup, near_sets, paragraph_dedup, queries
from bazaar.llm.components import connected_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(sets, percent=80):
    """The smallest key reachable through sufficiently similar sets, for every key."""
    label = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice("xyzw") * rng.randrange(1, 9)
    return words


@pytest.fixture(scope="module")
def made_up():
    """Families of edited copies, at, above and below the threshold."""
    rng, texts = random.Random(9), []
    for size in (6, 9, 30, 60, 200, 700):
        for _ in range(4):
            first = [rng.choice("abcdefgh") * rng.randrange(1, 7) + str(rng.randrange(50)) for _ in range(size)]
            texts += [" ".join(edited(rng, first, rng.randrange(0, max(2, size // 30)))) for _ in range(6)]
    texts += [None, "", " \n", "one", "ONE", "two words", "the " * 40000, "the " * 50000, texts[0], texts[0]]
    return dict(enumerate(texts))


def test_documents_equal_all_pairs(spark, made_up):
    df = spark.createDataFrame([(k + 5, t, "x") for k, t in made_up.items()], "doc_id int, text string, component string")
    got = jaccard_join.similar_documents(df).collect()
    sets = {k + 5: shingles(t) for k, t in made_up.items()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), c) for k, c in brute_components(sets).items()}
    assert len(got) == len(sets) and jaccard_join.similar_documents(df.limit(0)).count() == 0


def test_hot_groups_are_split(spark, made_up, monkeypatch):
    monkeypatch.setattr(near_sets, "TASK_SHINGLES", 400)
    test_documents_equal_all_pairs(spark, made_up)


@pytest.mark.parametrize("linker", [jaccard_join.tree_links, paragraph_dedup.pair_links])
def test_linkers_connect_what_all_pairs_connect(linker):
    rng = np.random.default_rng(6)
    for _ in range(40):
        base = [rng.integers(0, 1 << 63, rng.integers(1, 90), dtype=np.uint64) for _ in range(5)]
        sets = []
        for _ in range(50):
            one = base[rng.integers(5)]
            sets.append(np.unique(np.concatenate([one[rng.random(len(one)) < 0.93], one[:1], rng.integers(0, 1 << 63, rng.integers(0, 3), dtype=np.uint64)])))
        want = brute_components({i: set(s.tolist()) for i, s in enumerate(sets)})
        label = {i: i for i in want}
        for a, b in linker(sets, 80):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {k: new if v == old else v for k, v in label.items()}
        assert label == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(7000, 6000), (5000, 7000), (3, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1100)} | {i: 5000 for i in (5000, 6000, 7000)}


def test_paragraphs(spark):
    rng = random.Random(8)
    passage = [f"w{rng.randrange(900)}" for _ in range(60)]
    other = lambda: " ".join(f"v{rng.randrange(9000)}" for _ in range(40))
    texts = [other() + "\n" + " ".join(edited(rng, passage, i % 3 > 1)) + "\n" + other() for i in range(6)]
    texts += [other(), None, "", "short line\nshort line", other() + "\nshort line"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = paragraph_dedup.repeated_paragraphs(df).collect()
    assert sorted((r.doc_id, r.line, r.first_doc_id, r.first_line, r.removed) for r in got) == [(i, 1, 0, 1, i > 0) for i in range(6)]
    left = {r.doc_id: r.text for r in paragraph_dedup.remove_repeated_paragraphs(df).collect()}
    cut = lambda t: "\n".join(x for i, x in enumerate(t.split("\n")) if i != 1)
    assert left == {i: cut(t) if 0 < i < 6 else t for i, t in enumerate(texts)}


def test_short_texts_and_lines(spark, scratch):
    texts = {1: "one two\nthree four\nfive", 2: "one two\nthree four\nfive", 3: "one two\nthree four", 4: "one two\nthree four"}
    long = " ".join(f"word{i}" for i in range(20))
    texts |= {5: long, 6: f"x\n{long}\ny z", 10: "a line of six short words\nmine", 11: "yours\na line of six short words", 7: None, 8: "", 9: "own words\nin this text alone"}
    df = spark.createDataFrame([*texts.items(), (9, texts[9])], "doc_id long, text string")
    df.write.parquet(os.path.join(scratch, "documents.parquet"))
    got = queries.repeated_paragraph_places(spark, scratch).collect()
    assert sorted((r.doc_id, r.line, r.n_words, r.first_doc_id, r.removed) for r in got if r.n_words) == [(1, 0, 5, 1, False), (2, 0, 5, 1, True)]
    assert sorted((r.doc_id, r.line, r.first_doc_id, r.removed) for r in got if not r.n_words) == [(5, 0, 5, False), (6, 1, 5, True)]


def test_passages_inside_other_paragraphs(spark):
    rng = random.Random(7)
    some = lambda n: [f"v{rng.randrange(90000)}" for _ in range(n)]
    shared = [some(50) for _ in range(30)]
    texts = {}
    for i in range(90):
        words = some(rng.randrange(90)) + shared[i % 30] + some(rng.randrange(90))
        texts[i] = "".join(w + rng.choice("    \n" if i % 2 else " ") for w in words)
    loop = " ".join(some(7) * 3000)
    texts |= {200: " ".join(some(400)), 201: None, 202: "", 203: " ".join(shared[0][:37]), 204: loop, 205: "x " + loop, 206: " ".join(some(9) * 500)}
    rows = [(k, t, 1) for k, t in texts.items()] + [(200, texts[200], 2), (None, None, 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, word int")
    none = spark.createDataFrame([], "doc_id long, line int")
    got = paragraph_dedup.repeated_passages(df, none).collect()
    for r in got:
        run = " ".join(texts[r.doc_id].split()[r.word : r.word + r.n_words])
        assert run in " ".join(texts[r.first_doc_id].split()) and r.removed == (r.doc_id != r.first_doc_id)
        assert texts[r.doc_id].split("\n")[r.line].split()[0] in texts[r.doc_id].split()[: r.word + 1]
    pairs = {(r.doc_id, r.first_doc_id) for r in got}
    assert {(i, i % 30) for i in range(90)} | {(204, 204), (205, 204)} <= pairs and {d for d, _ in pairs} == {*range(90), 204, 205}
    cut = spark.createDataFrame([(i, line) for i in range(1, 90) for line in range(200)], "doc_id long, line int")
    assert {r.doc_id for r in paragraph_dedup.repeated_passages(df, cut).collect()} == {204, 205}
    assert paragraph_dedup.repeated_passages(df.limit(0), none).count() == 0


def brute_lines(texts, least=line_dedup.LEAST_WORDS):
    """From every line on as many lines as make a chunk, looked up among all others; for chunks of up to 11 lines."""
    first, found = {}, []
    for k, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        worded = [i for i, x in enumerate(lines) if x.strip()]
        for a in worded:
            for b in worded:
                if b > a and len(" ".join(lines[a : b + 1]).split()) >= least:
                    place = (k, 0 if a == worded[0] else a, len(lines) if b == worded[-1] else b + 1)
                    found.append((place, first.setdefault(tuple(lines[a : b + 1]), place)))
                    break
    kept = {(k, i) for place, (k, a, b) in found if place != (k, a, b) for i in range(a, b)}
    gone = {(k, i) for (k, a, b), at in found if at != (k, a, b) and not any((k, i) in kept for i in range(a, b)) for i in range(a, b)}
    return {k: t if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if (k, i) not in gone) for k, t in texts.items()}


def cleaned(spark, texts):
    df = spark.createDataFrame([(k, t, 3) for k, t in texts.items()], "doc_id long, text string, first int")
    return {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(df).collect()}


def test_short_shared_blocks(spark):
    own = lambda i: f"own line {i} of some words"
    texts, want = {}, {}
    for i in range(60):
        n = 2 + i % 5
        block = [" ".join(f"shared{i}.{j}.{w}" for w in range(50 // n + 1)) for j in range(n)]
        block[1:1] = [""] * (i % 3)
        texts[i] = "\n".join([own(4 * i), *block, own(4 * i + 1)])
        texts[100 + i] = "\n".join([own(4 * i + 2), *block, own(4 * i + 3)])
        want |= {i: texts[i], 100 + i: own(4 * i + 2) + "\n" + own(4 * i + 3)}
    assert cleaned(spark, texts) == want == brute_lines(texts)


def test_frequent_short_lines_stay(spark):
    # Made-up programs that end alike.
    texts = {i: f"int f{i}(void) {{\n  for (;;) {{\n    g{i}();\n  }}\n  return 0;\n}}\n" for i in range(9)}
    assert cleaned(spark, texts) == texts


def test_one_copy_stays_in_one_piece(spark):
    x, one, two = (" ".join(f"{name}{i}" for i in range(20)) for name in "xyz")
    left = cleaned(spark, {1: f"{x}\n{one}", 2: f"{x}\n{one}\n{two}", 3: f"{one}\n{two}"})
    assert left == {1: f"{x}\n{one}", 2: f"{x}\n{one}\n{two}", 3: ""}


def test_lines(spark):
    rng = random.Random(5)
    lines = [f"line {i} of some words that make it longer" for i in range(400)]
    block = lines[:30]
    texts = {i: "\n".join(rng.sample(lines[30:], rng.randrange(9)) + block[rng.randrange(3) :] + [""] * (i % 3)) for i in range(20)}
    texts |= {50: None, 51: "", 52: "\n\n\n", 54: texts[3], 55: "tail\n" + texts[3]}
    got = cleaned(spark, texts)
    assert got == brute_lines(texts)
    assert got[54] == "" and len(got[55].split("\n")) < 12


def test_blocks_of_very_short_lines(spark):
    block = "\n".join(f"w{i}" for i in range(300))
    left = cleaned(spark, {1: block, 2: "a\n" + block + "\nb", 3: "x\ny\n" * 20_000})
    assert left[1] == block and len(left[2].split("\n")) < 60 and left[2].startswith("a\n") and left[2].endswith("\nb") and len(left[3]) < 200


def test_whole_tables(spark, tables_root):
    for scale in ("sf0.001", "odd"):
        folder = os.path.join(tables_root, scale)
        texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
        sets = {k: shingles(t) for k, t in texts.items()}
        got = queries.similar_document_groups(spark, folder).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), c) for k, c in brute_components(sets).items()}
        assert {r.doc_id: r.text for r in queries.documents_without_repeated_lines(spark, folder).collect()} == brute_lines(texts)
        assert queries.repeated_paragraph_places(spark, folder).where("removed").count() > 0
