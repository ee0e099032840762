"""Repairs the structure of conversations with the fewest and mildest edits.

A sound conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word.  Every turn with text is kept,
given the other role or deleted, and empty turns are put in where a role is
missing; ``COSTS`` says what each costs.  Blank turns and repeated ones are
always deleted.  Of the cheapest ways to repair, the one whose edit letters
come first in the alphabet is taken.

What the rest of a conversation costs depends on how far it has come: at its
start, after the system, a user or an assistant turn.  These four costs, less
their minimum, take few different values.  So a table gives for each of them,
and for every possible run of ``BLOCK`` turns, the costs before the run:

1. Turns are sorted in ranges over the whole table and cut into pieces, so even
   a conversation with a third of all turns is spread over many tasks.
2. Each piece is gone through backwards, a run of turns a lookup.
3. Then it is gone through forwards: the turns of a run get their own costs back
   from the costs after the run, and each turn takes its first best edit.
4. For a conversation of several pieces, step 2 and 3 are first summarised for
   all costs and starts a piece can have; chaining the summaries tells which it
   does have.

Defined results: turns are ordered by their number, null first, then by role,
the text's first 40 characters and its digest; a null role is none, a null text
blank; null ids make one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import stored

#: What each edit costs: keep, give another role, delete, insert; and what a kept turn costs whose text breaks off.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
CUT_SHORT = 1
#: The role that comes next, and where it leads, from the start, after the system, a user and an assistant turn.
_DUE = "uuau"
_NEXT = (2, 2, 3, 2)
#: Empty turns that are missing at a conversation's end.
_MISSING = (0, 2, 1, 0)
#: A turn as one number: 0 must go, else its role's place here from 1 on, and 4 more where its text breaks off.
_ROLES = "sua"
KINDS = 9
BLOCK = 4


class Tables:
    """Transitions between the different costs of what is left; ``costs[0]`` are those at a conversation's end."""

    def __init__(self) -> None:
        self.costs = [tuple(COSTS["I"] * m for m in _MISSING)]
        known, before = {self.costs[0]: 0}, []
        for after in self.costs:  # grows until no new costs turn up
            before.append([])
            for kind in range(KINDS):
                costs = self._before(after, kind)
                costs = tuple(c - min(costs) for c in costs)
                if costs not in known:
                    known[costs] = len(self.costs)
                    self.costs.append(costs)
                before[-1].append(known[costs])
        self.one = self.run = np.array(before)
        for _ in range(BLOCK - 1):
            self.run = self.one[self.run].swapaxes(1, 2).reshape(len(before), -1)
        self.edits = [[[self._edit(after, kind, at) for at in range(4)] for kind in range(KINDS)] for after in self.costs]
        self.leads_to = np.array([[[at for _, at in row] for row in kinds] for kinds in self.edits])

    def _own(self, after: tuple, kind: int, at: int) -> dict[str, tuple[int, int]]:
        """For each edit of the turn itself, the costs from there on and where it leads."""
        if not kind:
            return {"D": (COSTS["D"] + after[at], at)}
        role, late = (*_ROLES, "")[(kind - 1) % 4], CUT_SHORT * (kind > 4)
        found = {"D": (COSTS["D"] + after[at], at), "R": (COSTS["R"] + late + after[_NEXT[at]], _NEXT[at])}
        if role == _DUE[at] or role == "s" and not at:
            to = 1 if role == "s" else _NEXT[at]
            found["K"] = COSTS["K"] + late + after[to], to
        return found

    def _before(self, after: tuple, kind: int) -> list[int]:
        """The costs before a turn, given those after it; up to two inserted turns lead to any role."""
        costs = [min(self._own(after, kind, at).values())[0] for at in range(4)]
        for _ in range(2):
            costs = [min(c, COSTS["I"] + costs[_NEXT[at]]) for at, c in enumerate(costs)]
        return costs

    def _edit(self, after: tuple, kind: int, at: int) -> tuple[str, int]:
        """The first in the alphabet of the cheapest edits that lead past a turn, and where they lead."""
        costs, edits = self._before(after, kind), ""
        while True:
            own = self._own(after, kind, at)
            if own["D"][0] == costs[at]:
                return edits + "D", at
            if COSTS["I"] + costs[_NEXT[at]] == costs[at]:
                edits, at = edits + "I", _NEXT[at]
                continue
            letter = min(e for e, (cost, _) in own.items() if cost == costs[at])
            return edits + letter, own[letter][1]

    def trace(self, kinds: list[int], costs: int, at: int) -> tuple[list[str], int]:
        """The edits up to and with each turn, and where they lead, given the costs after the last one and where the first one starts."""
        runs = [kinds[i : i + BLOCK] for i in range(0, len(kinds), BLOCK)]
        ends = [costs]
        for run in reversed(runs[1:]):
            if len(run) == BLOCK:
                ends.append(self.run[ends[-1], sum(kind * KINDS**i for i, kind in enumerate(reversed(run)))])
            else:
                ends.append(self._after_each([0, *run], ends[-1])[0])
        found = []
        for run, costs in zip(runs, reversed(ends)):
            for kind, after in zip(run, self._after_each(run, costs)):
                edits, at = self.edits[after][kind][at]
                found.append(edits)
        return found, at

    def _after_each(self, kinds: list[int], costs: int) -> list[int]:
        """The costs after each turn of a run, back from those after the last one."""
        after = [costs]
        for kind in reversed(kinds[1:]):
            after.append(self.one[after[-1], kind])
        return after[::-1]

    def summary(self, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For all costs after these turns, the costs before them, and where each start leads."""
        after = [np.arange(len(self.costs))]
        for kind in reversed(kinds.tolist()):
            after.append(self.one[after[-1], kind])
        costs = after.pop()
        at = np.tile(np.arange(4), (len(costs), 1))
        for kind in kinds.tolist():
            at = self.leads_to[after.pop()[:, None], kind, at]
        return costs, at


def _chained(pieces: pd.DataFrame) -> pd.DataFrame:
    """Which costs come after each piece of one conversation, and where it starts, from the pieces' summaries."""
    pieces = pieces.sort_values("first").reset_index(drop=True)
    after, at, starts = [0], 0, []
    for costs in reversed(pieces["costs"][1:].tolist()):
        after.append(int(costs[after[-1]]))
    after.reverse()
    for costs, ends in zip(after, pieces["ends"]):
        starts.append(at)
        at = int(ends[4 * costs + at])
    return pd.DataFrame({"first": pieces["first"], "after": after, "start": starts, "last": pieces.index == len(pieces) - 1})


def _located(pieces: DataFrame) -> DataFrame:
    """``pieces`` (first, conv, kinds) with the costs ``after`` each, its ``start``, and whether it is the ``last`` of its conversation."""

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = Tables()
        for batch in batches:
            found = [tables.summary(np.array(k)) for k in batch.column(2).to_pylist()]
            costs, ends = ([x[i].ravel().tolist() for x in found] for i in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(x, pa.list_(pa.int32())) for x in (costs, ends))], names=["first", "conv", "costs", "ends"])

    several = stored(pieces.groupBy("conv").count().where("count > 1").select("conv"), "long-conversations")
    kind = pieces.schema["conv"].dataType.simpleString()
    parts = pieces.select("first", "conv", "kinds").join(several, "conv", "left_semi").select("first", "conv", "kinds")
    parts = parts.mapInArrow(summaries, f"first bigint, conv {kind}, costs array<int>, ends array<int>")
    chained = parts.groupBy("conv").applyInPandas(_chained, "first bigint, after int, start int, last boolean")
    found = pieces.join(chained, "first", "left")
    return found.select(*pieces.columns, F.coalesce("after", F.lit(0)).alias("after"), F.coalesce("start", F.lit(0)).alias("start"), F.coalesce("last", F.lit(True)).alias("last"))


def edits(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", piece: int = 1 << 16) -> DataFrame:
    """(conv_id, place, turn, role, text, copies, fault, edits) of every different turn.

    ``place`` orders the turns of a conversation.  ``fault`` is blank,
    duplicate, truncated or null, and of ``copies`` equal turns the first may
    have another than the rest, which are duplicates.  ``edits`` holds a
    letter for every turn inserted before the first copy (I), for each copy
    (K kept, R given the role that is due, D deleted) and for turns missing
    at the conversation's end.
    """
    said, by = F.coalesce(text, F.lit("")), F.coalesce(role, F.lit(""))
    end = F.rtrim(said, F.lit(" \t\n\x0b\x0c\r"))
    own = F.struct(F.struct(F.col(conv_id).alias("id")).alias("conv"), F.col(turn).alias("turn"), by.alias("role"), F.left(said, F.lit(40)).alias("head"), F.md5(said).alias("digest"))
    every = turns.select(own.alias("row"), said.alias("text"), (end == "").alias("blank"), (~end.rlike(r"[.!?]\z")).alias("cut"))
    different = stored(every.groupBy("row", "blank", "cut").agg(F.count("*").alias("copies")), "different-turns")

    same = F.struct("row.conv", "row.role", "row.digest").alias("same")
    again = different.where("not blank").groupBy(same).agg(F.min("row").alias("origin"), F.max("row").alias("latest")).where("origin != latest")
    marked = different.withColumn("same", same).join(again, "same", "left").withColumn("again", F.coalesce(F.col("row") != F.col("origin"), F.lit(False)))
    number = F.coalesce(*(F.when(F.left("row.role", F.lit(1)) == r, i) for i, r in enumerate(_ROLES, 1)), F.lit(4)) + F.when(F.col("cut"), 4).otherwise(0)
    fault = F.when(F.col("blank"), "blank").when(F.col("again"), "duplicate").when(F.col("cut"), "truncated")
    kind = F.when(F.col("blank") | F.col("again"), 0).otherwise(number)
    ordered = marked.select("row", "copies", fault.alias("fault"), kind.alias("kind")).repartitionByRange("row").sortWithinPartitions("row")
    ordered = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")

    held = F.array_sort(F.collect_list(F.struct("place", "kind", "copies")))
    pieces = ordered.groupBy(F.col("row.conv").alias("conv"), F.floor(F.col("place") / piece).alias("piece")).agg(held.alias("held"))
    pieces = stored(pieces.select(F.col("held.place")[0].alias("first"), "conv", F.col("held.kind").alias("kinds"), F.col("held.place").alias("places"), F.col("held.copies").alias("copies")), "conversation-pieces")

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = Tables()
        for batch in batches:
            for places, kinds, copies, after, start, last in zip(*(c.to_pylist() for c in batch.columns)):
                found, at = tables.trace(kinds, after, start)
                found = [e + "D" * (n - 1) for e, n in zip(found, copies)]
                found[-1] += "I" * _MISSING[at] * last
                yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(found, pa.string())], names=["place", "edits"])

    traced = _located(pieces).select("places", "kinds", "copies", "after", "start", "last").mapInArrow(trace, "place bigint, edits string")
    texts = every.groupBy("row").agg(F.first("text").alias("text"))
    log = ordered.join(traced, "place").join(texts, "row")
    return log.select(F.col("row.conv.id").alias(conv_id), "place", F.col("row.turn").alias(turn), F.col("row.role").alias(role), "text", "copies", "fault", "edits")


class _Reading:
    """What has been seen of one conversation in a log of edits, read turn by turn."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.audit: list[str] = []
        self.digest, self.number, self.before, self.given = sha256(), None, None, ""

    def turn(self, number: int | None, role: str, text: str, copies: int, fault: str | None, edits: str) -> None:
        counts, initial = self.counts, role[:1]
        if number is not None:
            counts["gaps"] += max(0, number - self.number - 1) if self.number is not None else 0
            self.number = number
        if fault:
            counts[fault] += 1
        counts["blank" if fault == "blank" else "duplicate"] += copies - 1
        counts["illegal"] += (self.before is not None and self.before + initial not in ("su", "ua", "au")) + copies - 1
        self.before = initial
        counts["cost"] += sum(map(COSTS.get, edits)) + CUT_SHORT * (fault == "truncated" and not edits.lstrip("I").startswith("D"))
        self.audit.append(edits)
        for edit in edits:
            if edit != "D":
                due = "assistant" if self.given[:1] == "u" else "user"
                line = f"{role if edit == 'K' else due}:{'' if edit == 'I' else text}"
                self.digest.update((("\n" if self.given else "") + line).encode())
                self.given = role if edit == "K" else due

    def row(self) -> tuple:
        return (*self.counts.values(), "".join(self.audit), self.digest.hexdigest())


def report(log: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation in a log of ``edits``: its faults, and what the repair costs and gives.

    Columns: ``conv_id``; ``gaps``, the numbers missing between the first and
    last turn; how many turns are ``blank``, ``duplicate`` and ``truncated``;
    ``illegal``, neighbours whose roles may not follow each other; ``cost``;
    ``audit``, all edit letters; and ``repaired_sha256``, the digest of the
    repaired turns as ``role:text`` lines.  A digest can only be taken in
    order, so one task reads each conversation through, turn by turn.
    """
    kind = log.schema[conv_id].dataType.simpleString()
    names = [conv_id, *_Reading().counts, "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reading = own = None
        for batch in batches:
            done = []
            for id, *values in zip(*(c.to_pylist() for c in batch.columns)):
                if reading is None or id != own:
                    if reading:
                        done.append((own, *reading.row()))
                    reading, own = _Reading(), id
                reading.turn(*values)
            yield rows(done, batch.column(0).type)
        if reading:
            yield rows([(own, *reading.row())], batch.column(0).type)

    def rows(done: list[tuple], of: pa.DataType) -> pa.RecordBatch:
        types = [of, *[pa.int64()] * (len(names) - 3), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], t) for i, t in enumerate(types)], names=names)

    ordered = log.repartition(conv_id).sortWithinPartitions(conv_id, "place")
    schema = f"`{conv_id}` {kind}, " + ", ".join(f"{n} bigint" for n in names[1:-2]) + ", audit string, repaired_sha256 string"
    return ordered.select(conv_id, F.col(turn).cast("bigint"), role, text, "copies", "fault", "edits").mapInArrow(run, schema)
