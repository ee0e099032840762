"""Finds license notices in texts, also misspelt or slightly reworded ones.

A notice that may hold ``k`` errors is cut into ``k + 1`` pieces: any text
within ``k`` edits of it keeps one piece intact.  An Aho-Corasick automaton
finds all pieces of all notices in one pass; around each find the ``regex``
library's bounded-error matching settles whether the notice stands there and
where.  A phrase that allows no error is one piece, whose find is the match.

The words that tell one license from another, such as its name or version, must
stand as they are, and none may follow that makes it another license.

Texts are compared as words: A-Z lower-cased, everything in ASCII but letters
and digits taken as a gap.

Defined results: null and empty texts have no words and no matches; repeated
rows are searched one by one; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.words import separators

MATCHES = "array<struct<label: string, first: bigint, last: bigint, edits: int, score: double, phrase: boolean>>"


class Notice(NamedTuple):
    """A notice's words, the label it proves, and the most edits (characters) it may differ by.

    ``exact`` are the words in it that allow no edit, ``other`` those that make
    it another license where one is among the next three.
    """

    words: str
    label: str
    edits: int
    exact: str = ""
    other: str = ""


#: Short phrases that must stand word for word.
PHRASES = [Notice("cc by", "cc-by", 0), Notice("general public license", "gpl", 0), Notice("all rights reserved", "reserved", 0)]
#: Opening words of common notices, with about one edit allowed for every twelve characters.
NOTICES = [
    Notice("licensed under the apache license version 2 0", "apache-2.0", 3, "2 0"),
    Notice("released under the mit license", "mit", 2, "mit"),
    Notice("licensed under the mit license", "mit", 2, "mit"),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6),
    Notice("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc", 9),
    Notice("redistribution and use in source and binary forms with or without modification", "bsd", 6),
    Notice("licensed under the gnu general public license", "gpl", 3, "gnu general"),
    Notice("gnu lesser general public license", "lgpl", 2, "lesser"),
    Notice("gnu affero general public license", "agpl", 2, "affero"),
    Notice("subject to the terms of the mozilla public license", "mpl", 4, "mozilla"),
    Notice("made available under the terms of the eclipse public license", "epl", 5, "eclipse"),
    Notice("licensed under the eupl", "eupl", 1, "eupl"),
    Notice("licensed under the european union public licence", "eupl", 4, "european union"),
    Notice("distributed under the boost software license", "bsl-1.0", 3, "boost"),
    Notice("licensed under a creative commons attribution", "cc-by", 3, "attribution", "noncommercial non noderivs noderivatives no sharealike share"),
    Notice("creative commons attribution sharealike", "cc-by-sa", 3, "attribution sharealike"),
    Notice("creative commons attribution noncommercial", "cc-by-nc", 3, "attribution noncommercial"),
    Notice("creative commons attribution noderivatives", "cc-by-nd", 3, "attribution noderivatives"),
    Notice("dedicated to the public domain under cc0", "cc0", 3, "cc0"),
    Notice("this is free and unencumbered software released into the public domain", "unlicense", 5),
]


class Scanner:
    def __init__(self, notices: list[Notice]) -> None:
        fold = np.where(separators("symbol"), 0x20, np.arange(256)).astype(np.uint8)
        fold[0x41:0x5B] = np.arange(0x61, 0x7B)
        self.fold = fold.tobytes()
        self.notices = notices
        seeds: dict[str, list[tuple[int, int]]] = {}
        for n, notice in enumerate(notices):
            text, k = f" {notice.words} ", notice.edits
            cuts = [len(text) * i // (k + 1) for i in range(k + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(text[a:b], []).append((n, a))
        self.seeds = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.seeds.add_word(seed, (len(seed), places))
        self.seeds.make_automaton()
        self.near = [regex.compile(rf"(?b)(?: {notice.words} ){{e<={notice.edits}}}") for notice in notices]

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """The number of words, and (label, first word, last word, edits, score, phrase) of every match in order."""
        words = text.translate(self.fold).split()
        # One character a byte keeps places in step; notices are plain ASCII.
        plain = f" {b' '.join(words).decode('latin-1')} "
        starts: dict[int, list[int]] = {}
        for end, (size, places) in self.seeds.iter(plain):
            for n, a in places:
                starts.setdefault(n, []).append(end + 1 - size - a)
        if not starts:
            return len(words), []
        gaps = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), np.uint8) == 0x20)
        found = []
        for n, at in starts.items():
            notice = self.notices[n]
            for start, end, edits in self._confirmed(n, sorted(set(at)), plain):
                first = int(np.searchsorted(gaps, start, side="right")) - (plain[start] == " ")
                last = int(np.searchsorted(gaps, end - 1)) - 1
                found.append((notice.label, first, max(first, last), edits, 1 - edits / len(notice.words), not notice.edits))
        return len(words), sorted(found, key=lambda m: (m[1], m[2], m[0]))

    def _confirmed(self, n: int, at: list[int], text: str) -> Iterator[tuple[int, int, int]]:
        """(start, end, edits) of the notice near the places where a seed says that it starts."""
        size, k = len(self.notices[n].words) + 2, self.notices[n].edits
        if not k:
            yield from ((a, a + size, 0) for a in at)
            return
        done = -1
        for a in at:
            if a + k < done:
                continue  # inside the match before
            low = max(0, a - k, done - 1)
            if m := self.near[n].search(text, low, min(len(text), a + size + 2 * k)):
                done = m.end()
                next_words = text[done : done + 100].split()[:3]
                if f" {self.notices[n].exact} ".replace("  ", " ") in f" {m[0]} " and not set(next_words) & set(self.notices[n].other.split()):
                    yield m.start(), done, sum(m.fuzzy_counts)


def find_notices(df: DataFrame, notices: list[Notice] | None = None, text: str = "text") -> DataFrame:
    """``df`` with ``n_words`` and ``matches`` (replacing columns of those names).

    A match has its label, first and last word (from 0), edits, a score from 0
    to 1 (1: no edits) and whether it is an exact phrase.  By default it looks
    for ``PHRASES`` and ``NOTICES``.
    """
    wanted = [*PHRASES, *NOTICES] if notices is None else notices
    kept = [c for c in df.columns if c not in ("n_words", "matches")]
    at = kept.index(text)
    names = ("label", "first", "last", "edits", "score", "phrase")
    kind = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.bool_())))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(wanted)
        for batch in batches:
            rows = [scanner.scan(t.as_py() or b"") for t in batch.column(at).cast(pa.binary())]
            matches = pa.array([[dict(zip(names, m)) for m in found] for _, found in rows], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([n for n, _ in rows], pa.int64()), matches], names=[*kept, "n_words", "matches"])

    schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept] + ["n_words bigint", f"matches {MATCHES}"])
    return df.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(run, schema)
