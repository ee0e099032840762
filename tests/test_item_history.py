"""Dated versions of made-up items, loaded at once and in parts, late and repeated ones included."""

import datetime as dt
import itertools
import json
import random

from bazaar.operators.history import STATE
from bazaar.plans.item_history import load_history, read_history

RESPONSE = "itemid long, shopid long, fetched_at timestamp, http_status int, body string"


def expected(responses):
    best, out = {}, set()
    for i, s, at, _, body in responses:
        if body and body > best.setdefault((i, s), {}).get(at, ""):
            best[i, s][at] = body
    for k, fetches in best.items():
        states = [(at, tuple(json.loads(fetches[at])["data"].get(f) for f in STATE)) for at in sorted(fetches)]
        runs = [list(g) for _, g in itertools.groupby(states, key=lambda x: x[1])]
        ends = [r[0][0] for r in runs[1:]] + [None]
        out |= {(*k, *r[0][1], r[0][0], end, len(r)) for r, end in zip(runs, ends)}
    return out


def test_loads_in_any_order_give_the_same_history(spark, tmp_path):
    rng = random.Random(2)
    at = lambda: dt.datetime(2026, 11, rng.randint(1, 4), rng.randint(0, 23), tzinfo=dt.timezone.utc)
    body = lambda: rng.choice([None] + [json.dumps({"data": {"name": rng.choice(["a", None]), "price": rng.choice([1, 2]), "stock": rng.randint(0, 3)}}) for _ in range(9)])
    responses = [(rng.randint(1, 3), 1, at(), 200, body()) for _ in range(150)]
    landed = spark.createDataFrame(responses, RESPONSE)
    parts = [responses[:60], responses[60:], responses[:60], []]
    for i, part in enumerate(parts):
        load_history(spark.createDataFrame(part, RESPONSE), landed, str(tmp_path / "history"), buckets=2)
        rows = [tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in read_history(spark, str(tmp_path / "history")).collect()]
        if i:
            assert set(rows) == expected(responses) and len(rows) == len(set(rows))
