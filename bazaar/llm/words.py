"""Words and word n-grams of many texts at once, hashed from their raw UTF-8 bytes.

Texts are read straight from Arrow buffers in slices of about a megabyte, so
memory stays near forty times the longest text whatever the batch size.  A
word's hash depends on its bytes alone, and an n-gram's on its words in
order, both with 64 bits, so equal n-grams agree in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_GRAM = np.uint64(0xD6E8FEB86659FD93)


def separators(kind: str) -> np.ndarray:
    """The bytes that separate words: ``space`` (ASCII white space) or ``symbol`` (ASCII but letters and digits)."""
    byte = np.arange(256)
    if kind == "space":
        return (byte == 0x20) | ((byte >= 0x09) & (byte <= 0x0D))
    letter = ((byte | 0x20) >= 0x61) & ((byte | 0x20) <= 0x7A)
    digit = (byte >= 0x30) & (byte <= 0x39)
    return (byte < 0x80) & ~letter & ~digit


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _over(pick: np.ufunc, values: np.ndarray, n: int) -> np.ndarray:
    """What ``pick`` (minimum or maximum) makes of the ``n`` values from each place on, or of those there are."""
    out, done = values.copy(), 1
    while done < n:
        step = min(done, n - done)
        out[:-step] = pick(out[:-step], out[step:])
        done += step
    return out


def smallest_of_a_stretch(values: np.ndarray, n: int) -> np.ndarray:
    """Which values are the smallest of some ``n`` neighbours; every stretch of ``n`` has one."""
    # The stretches that hold a place start up to it.
    return _over(np.maximum, _over(np.minimum, values, n)[::-1], n)[::-1] == values


class Powers:
    """Powers of the base and of its inverse, up to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up[:n], self.down[:n]


def texts_in_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of rows; null counts as empty.

    A run ends where it would pass ``slice_bytes``; a longer text is a run of its own.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


class Words:
    """The words of a slice of texts.

    ``start``/``end`` are byte positions, ``hash`` one 64-bit hash a word, and
    text ``i`` has the words ``first[i]:first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> None:
        self.data, self.start, self.end, self.hash = data, start, end, hashes
        self.first = np.searchsorted(start, offsets)

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    def left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], self.count) - np.arange(len(self.hash))

    def grams(self, n: int) -> np.ndarray:
        """A hash for the ``n`` words from each word on; past a text's end the value means nothing."""
        h = np.full(len(self.hash), n, np.uint64)
        for j in range(n):
            h *= _GRAM
            h[: max(0, len(h) - j)] += self.hash[j:]
        return mix(h)

    def shingles(self, n: int) -> list[np.ndarray]:
        """Per text its distinct ``n``-word shingles, sorted; a text of fewer words is one shingle, one of none has none."""
        grams, count = self.grams(n), self.count
        short = {m: self.grams(m) for m in set(count[(count > 0) & (count < n)].tolist())}
        out = []
        for f, c in zip(self.first[:-1].tolist(), count.tolist()):
            out.append(np.unique(grams[f : f + c - n + 1]) if c >= n else short[c][f : f + 1] if c else grams[:0])
        return out

    def text(self, i: int, n: int) -> bytes:
        """The ``n`` words from word ``i`` on, joined by one space."""
        raw = self.data.tobytes() if not hasattr(self, "_raw") else self._raw
        self._raw = raw
        return b" ".join(raw[s:e] for s, e in zip(self.start[i : i + n].tolist(), self.end[i : i + n].tolist()))


class Splitter:
    """Splits slices of texts into hashed words; ``lower`` turns A-Z into a-z first."""

    def __init__(self, kind: str, lower: bool = True) -> None:
        self.apart = separators(kind)
        fold = np.arange(256, dtype=np.uint8)
        if lower:
            fold[0x41:0x5B] += 0x20
        self.fold = fold
        value = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.value = np.where(self.apart, np.uint64(0), value[fold])
        self.powers = Powers()

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        if not len(data):
            none = np.zeros(0, np.int64)
            return Words(data, offsets, none, none, np.zeros(0, np.uint64))
        inside = ~self.apart[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        begins[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        up, down = self.powers.upto(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.value[data] * up, out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * down[start])
        return Words(self.fold[data], offsets, start, end, hashes)
