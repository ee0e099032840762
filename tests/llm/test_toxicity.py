import zlib

import numpy as np
import pytest

from bazaar.llm import toxicity
from bazaar.llm.queries import toxicity_scores


def texts(n: int, seed: int) -> list[str]:
    """Made-up prose."""
    rng = np.random.default_rng(seed)
    words = np.array("the of and tion ing er ed an on re there house river stone light green walk seven".split())
    return [" ".join(rng.choice(words, rng.integers(8, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def model(spark):
    # Invented labels: the texts with a made-up insult are the toxic ones.
    rows = [(t, 0) for t in texts(150, 1)] + [(f"{t[:25]} grumpfel{end} {t}", 1) for t, end in zip(texts(50, 2), ["", "s", "heit", "ing"] * 13)]
    return toxicity.fit(spark.createDataFrame([*rows, (None, 0), ("no label", None)], "text string, toxic int"))


def test_unseen_endings_are_found_and_clean_texts_left_alone(spark, model):
    rows = [(t, False) for t in texts(40, 3)] + [("GRUMPFELEI " + t, True) for t in texts(40, 4)]
    got = toxicity.with_score(spark.createDataFrame(rows, "text string, bad boolean").selectExpr("*", "1 as score"), model).collect()
    assert all((r.score >= 0.5) == r.bad for r in got)


def test_odd_texts(spark, model):
    rows = [(1, None), (2, ""), (3, "a"), (4, "grumpfel " * 200_000), (4, "\U0001f600" * 50)]
    got = [(r.id, r.score) for r in toxicity.with_score(spark.createDataFrame(rows, "id int, text string"), model).collect()]
    assert [i for i, _ in got] == [1, 2, 3, 4, 4]
    assert got[0][1] == got[1][1] == got[2][1] < 0.5 < got[3][1]


@pytest.mark.parametrize("rows, score", [([], 0.5), ([("a b c d", 1)] * 3, 0.8), ([("a b c d", 0), ("e f g h", 1)], 0.5)])
def test_too_little_to_learn_from(spark, rows, score):
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    assert toxicity.with_score(spark.createDataFrame([("e f g h",)], "text string"), model).first().score == pytest.approx(score)


def test_held_out_documents(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    got = toxicity_scores(spark, folder)
    assert got.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = got.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r.held_out]
    toxic, clean = [r.score for r in held if r.toxic], [r.score for r in held if not r.toxic]
    assert toxic and np.mean([(t > c) + (t == c) / 2 for t in toxic for c in clean]) > 0.9
