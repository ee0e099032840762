"""Finds e-mail and IP addresses, card and phone numbers, also where they are disguised.

Plain identifiers are found in the text as it stands.  Then three transducers
rewrite disguises: look-alike letters and full-width forms to ASCII, spelled
digits to digits, ``(at)`` and ``dot`` to ``@`` and ``.``.  Each edit keeps
where it came from, so what the same detectors find in the rewritten text maps
back to the exact characters of the source.

All patterns run in time proportional to the text: runs of digits or letters
are entered at their start only.

Defined results: null and empty texts hold nothing; repeated rows are searched
one by one; an empty table gives an empty one.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")


def luhn(digits: str) -> bool:
    """Whether the digits pass the card check sum."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the undisguised identifiers, kind by kind, leftmost first and not overlapping."""
    found, done = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        # The local part is the run of its characters before the @; only that run is looked at.
        start = m.start()
        while start > done and not _LOCAL.match(text[start - 1]):
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            done = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


#: Letters of other scripts that look like ASCII ones, each above the letter it passes for.
_ALIKE = str.maketrans(
    "аеорсухіјѕԁһӏАВЕКМНОРСТХаοαρνΑΒΕΗΙΚΜΝΟΡΤΥΧΖ",
    "aeopcyxijsdhlABEKMHOPCTXaoapvABEHIKMNOPTYXZ",
)
#: Full-width forms of the printable ASCII characters.
_ALIKE |= {0xFF01 + i: 0x21 + i for i in range(94)}
_ALIKE_ANY = re.compile("[" + "".join(map(chr, _ALIKE)) + "]")
_DIGITS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789")) | {"plus": "+"}
_DIGIT = "(?:" + "|".join(_DIGITS) + ")"
#: At least four spelled digits in a row; fewer are ordinary prose.
_SPELLED = re.compile(rf"(?i)(?<![a-z0-9]){_DIGIT}(?:[ ,-]{{1,2}}{_DIGIT}){{3,}}(?![a-z0-9])")
_ONE = re.compile("(?i)" + _DIGIT)
_NAME = r"[A-Za-z0-9_%+-]"
#: A bracketed dot, or a bare word.
_DOT = re.compile(r"(?i)\s?[(\[{]\s?(?:dot|\.)\s?[)\]}]\s?|\sdot\s")
#: A name, a bracketed at or a bare one that a spelled dot follows, and a domain; the dots of both may be spelled.
_AT = re.compile(
    rf"(?i)(?<!{_NAME})(?P<local>{_NAME}++(?:(?:{_DOT.pattern[4:]}|\.){_NAME}++)*+)"
    rf"(?:\s?[(\[{{]\s?(?:at|@)\s?[)\]}}]\s?|\s(?:at|@)\s(?=[a-z0-9-]+\s?[(\[{{]?\s?dot\b))"
    rf"(?P<rest>[a-z0-9-]+(?:(?:{_DOT.pattern[4:]}|\.)[a-z0-9-]+)+)"
)
#: Four numbers with dots between them, some of them spelled or bracketed.
_SPELLED_IP = re.compile(rf"(?i)(?<![0-9])[0-9]{{1,3}}(?:(?:{_DOT.pattern[4:]}|\.)[0-9]{{1,3}}){{3}}(?![0-9])")


class Rewritten:
    """A text after edits, which knows the source span behind each of its own spans."""

    def __init__(self, text: str, edits: list[tuple[int, int, str]]) -> None:
        parts, self.own, self.source, self.kept = [], [], [], []
        at = length = 0
        for start, end, new in [*edits, (len(text), len(text), "")]:
            for piece, a, b, kept in ((text[at:start], at, start, True), (new, start, end, False)):
                if piece:
                    parts.append(piece)
                    self.own.append(length)
                    self.source.append((a, b))
                    self.kept.append(kept)
                    length += len(piece)
            at = end
        self.text = "".join(parts)

    def back(self, start: int, end: int) -> tuple[int, int]:
        """The source span of ``start:end``; an edit counts whole."""
        i, j = bisect_right(self.own, start) - 1, bisect_right(self.own, end - 1) - 1
        low = self.source[i][0] + (start - self.own[i] if self.kept[i] else 0)
        return low, self.source[j][0] + end - self.own[j] if self.kept[j] else self.source[j][1]


def _disguises(text: str) -> list[tuple[int, int, str]]:
    """The edits that undo spelled digits and at/dot disguises, in order."""
    edits = []
    for m in _SPELLED.finditer(text):
        edits.append((*m.span(), "".join(_DIGITS[d.lower()] for d in _ONE.findall(m[0]))))
    for m in _AT.finditer(text):
        edits.append((m.end("local"), m.start("rest"), "@"))
        edits += ((*d.span(), ".") for part in ("local", "rest") for d in _DOT.finditer(text, *m.span(part)))
    for m in _SPELLED_IP.finditer(text):
        edits += ((*d.span(), ".") for d in _DOT.finditer(text, *m.span()))
    ordered, done = [], 0
    for e in sorted(edits):
        if e[0] >= done:
            ordered.append(e)
            done = e[1]
    return ordered


def spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) of all identifiers, by start and then in the order of ``KINDS``."""
    plain = plain_spans(text)
    found = [(*s, False) for s in plain]
    alike = text if text.isascii() or not _ALIKE_ANY.search(text) else text.translate(_ALIKE)
    edits = _disguises(alike)
    if edits or alike is not text:
        clear = Rewritten(alike, edits)
        taken = {k: [s[1:] for s in plain if s[0] == k] for k in KINDS}
        for kind, a, b in plain_spans(clear.text):
            start, end = clear.back(a, b)
            i = bisect_left(taken[kind], (end,))  # the plain ones before it start before ``end``; the last of them ends last
            if not i or taken[kind][i - 1][1] <= start:
                found.append((kind, start, end, True))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``spans`` (replacing a column of that name): kind, start and end in code points, and whether it was disguised."""
    kept = [c for c in df.columns if c != "spans"]
    at = kept.index(text)
    names = ("kind", "start", "end", "disguised")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(names, s)) for s in spans(t.as_py() or "")] for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*kept, "spans"])

    schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept] + [f"spans {SPANS}"])
    return df.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(run, schema)
