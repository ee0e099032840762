import re
from hashlib import md5, sha256

import numpy as np
import pytest

from bazaar.llm import conversation_repair

DUE = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
SCHEMA = "conv_id int, turn int, role string, text string"


def cheapest(rows):
    """(cost, edits) of (role, must go, breaks off) turns, trying every edit of every turn."""
    dear = (10**9, "")

    def with_inserts(best):
        for _ in range(4):
            for at in range(4):
                for role in "ua":
                    if (to := DUE.get((at, role))) is not None:
                        best[at] = min(best[at], (best[to][0] + 2, "I" + best[to][1]))
        return best

    best = with_inserts({0: (0, ""), 1: dear, 2: dear, 3: (0, "")})
    for role, gone, cut in reversed(rows):
        own = {}
        for at in range(4):
            ways = [(best[at][0] + 3, "D" + best[at][1])]
            for letter, cost, to in [("K", 0, role), ("R", 2, "u"), ("R", 2, "a")]:
                if not gone and (to := DUE.get((at, to))) is not None:
                    ways.append((best[to][0] + cost + cut, letter + best[to][1]))
            own[at] = min(ways)
        best = with_inserts(own)
    return best[0]


def expected(rows):
    """The report on one conversation's (turn, role, text) rows, read from its definition."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2][:40], md5(r[2].encode()).hexdigest()))
    numbers = {t for t, _, _ in rows if t is not None}
    faults, seen = [], set()
    for _, role, text in rows:
        end = re.sub("[\x20\x09-\x0d]+$", "", text)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = cheapest([(r[1][:1], f in ("blank", "duplicate"), f == "truncated") for r, f in zip(rows, faults)])
    out, left = [], iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit != "D":
            due = "assistant" if out and out[-1].startswith("u") else "user"
            out.append(f"{role if edit == 'K' else due}:{text}")
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256("\n".join(out).encode()).hexdigest()


@pytest.mark.parametrize("piece", [1 << 16, 3])
def test_against_trying_everything(spark, piece):
    rng = np.random.default_rng(piece)
    # Turns made up for the test: any roles in any order, with blank, broken off and repeated texts.
    roles, texts = ["system", "user", "assistant", "tool", None], ["One.", "Two!", "Three? ", "cut off", " \n", None, "é" * 50 + "a.", "é" * 50 + "b."]
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(rng.integers(1, 30)):
            number = None if rng.random() < 0.1 else int(turn + rng.integers(0, 3))
            rows += [(conv, number, roles[rng.choice(5, p=[0.1, 0.4, 0.4, 0.05, 0.05])], str(turn) + texts[i] if (i := rng.integers(0, 8)) < 3 else texts[i])] * rng.choice([1, 1, 1, 3])
    log = conversation_repair.edits(spark.createDataFrame(rows, SCHEMA), piece=piece)
    got = {r[0]: tuple(r)[1:] for r in conversation_repair.report(log).collect()}
    assert got == {conv: expected([r[1:] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}


def test_log_keeps_what_was_deleted(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi.")]
    log = conversation_repair.edits(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as copies", "2 as edits")).orderBy("place").collect()
    assert [(r.turn, r.text, r.fault, r.edits) for r in log] == [(0, "Hello.", None, "K"), (1, "Hello.", "duplicate", "D"), (2, "Hi.", None, "K")]


def test_empty_table(spark):
    assert conversation_repair.report(conversation_repair.edits(spark.createDataFrame([], SCHEMA))).count() == 0
