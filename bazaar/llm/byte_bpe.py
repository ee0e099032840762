"""Byte-level BPE: text to token ids and back, with the ranks of a public tokenizer.

A text is cut into pre-tokens by the tokenizer's split pattern.  A pre-token
that is itself in the vocabulary is found through a minimal perfect hash: one
probe and one comparison, with no empty slots to ship.  Any other pre-token
is merged pair by pair, lowest rank first, through a heap over a linked list
of its bytes, so even a "word" of a million letters takes n log n steps.

The rank file is read once by the driver and broadcast; a vocabulary has a
fixed size (about a megabyte), whatever the corpus.

Defined results: a null text counts as empty and has no ids; null ids decode
to no bytes; an id outside the vocabulary fails the job.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose ids a task remembers; beyond it the memory starts afresh.
REMEMBERED = 400_000


class PerfectHash:
    """A minimal perfect hash from the keys to their values: as many slots as keys.

    Keys fall into buckets; the largest buckets first each get a seed that
    sends their keys to free slots.  Buckets of one key name their slot
    directly, as a negative seed.  ``parts`` are plain values to ship; ``made``
    turns them back into a table.
    """

    @classmethod
    def made(cls, parts: tuple) -> PerfectHash:
        table = cls.__new__(cls)
        table.keys, table.values, table.seeds = parts
        table.n = len(table.keys)
        return table

    @property
    def parts(self) -> tuple:
        return self.keys, self.values, self.seeds

    def __init__(self, items: dict[bytes, int]) -> None:
        n = self.n = len(items)
        self.keys: list[bytes] = [b""] * n
        self.values = np.zeros(n, np.int32)
        self.seeds = [0] * max(1, n // 3)
        buckets: dict[int, list[bytes]] = {}
        for key in items:
            buckets.setdefault(xxhash.xxh3_64_intdigest(key) % len(self.seeds), []).append(key)
        free = bytearray(b"\1" * n)
        ordered = sorted(buckets.items(), key=lambda b: (-len(b[1]), b[0]))
        for b, keys in ordered:
            if len(keys) == 1:
                break
            seed = 1
            while True:
                slots = {xxhash.xxh3_64_intdigest(k, seed) % n for k in keys}
                if len(slots) == len(keys) and all(free[s] for s in slots):
                    break
                seed += 1
            self.seeds[b] = seed
            for k in keys:
                self._put(xxhash.xxh3_64_intdigest(k, seed) % n, k, items[k], free)
        slot = 0
        for b, keys in ordered:
            if len(keys) == 1:
                slot = free.index(1, slot)
                self.seeds[b] = -slot - 1
                self._put(slot, keys[0], items[keys[0]], free)

    def _put(self, slot: int, key: bytes, value: int, free: bytearray) -> None:
        free[slot] = 0
        self.keys[slot], self.values[slot] = key, value

    def get(self, key: bytes) -> int:
        """The key's value, or -1."""
        if not self.n:
            return -1
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % len(self.seeds)]
        slot = -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.n
        return int(self.values[slot]) if self.keys[slot] == key else -1


class Tokenizer:
    """Encodes and decodes with ranks; ``pattern`` cuts a text into pre-tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, whole: PerfectHash | None = None) -> None:
        self.ranks = ranks
        self.whole = whole or PerfectHash(ranks)
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.cut = regex.compile(pattern)
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one pre-token: join the neighbouring pair of lowest rank, leftmost first, until none is known."""
        n, ranks = len(piece), self.ranks
        end = list(range(1, n + 1))  # where the part that starts here ends; 0 once it is merged away
        before = list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            j = end[i]
            if not j or j >= n or end[j] != stop:
                continue  # one of the two parts has changed since
            end[i], end[j] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := ranks.get(piece[i : end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if (h := before[i]) >= 0 and (r := ranks.get(piece[h:stop])) is not None:
                heapq.heappush(heap, (r, h, stop))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : end[i]]])
            i = end[i]
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        known, out = self.known, []
        for token in self.cut.findall(text):
            ids = known.get(token)
            if ids is None:
                piece = token.encode()
                rank = self.whole.get(piece)
                ids = (rank,) if rank >= 0 else self.merge(piece)
                if len(known) >= REMEMBERED:
                    known.clear()
                if len(token) <= 64:
                    known[token] = ids
            out += ids
        return out

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _with_column(df: DataFrame, ranks: dict[bytes, int], source: str, name: str, kind, convert, encodes: bool) -> DataFrame:
    """``df`` with column ``name``, made from ``source`` by ``convert(tokenizer, value)``; a column of that name is replaced."""
    shared = df.sparkSession.sparkContext.broadcast((ranks, PerfectHash(ranks).parts if encodes else PerfectHash({}).parts))
    kept = [F.col(f"`{c}`") for c in df.columns if c != name or c == source]
    clash = name == source
    schema = StructType([f for f in df.schema.fields if f.name != name] + [StructField(name, kind)])
    at = [f.name for f in df.schema.fields if f.name != name or clash].index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, parts = shared.value
        tokenizer = Tokenizer(known, whole=PerfectHash.made(parts))
        of = pa.list_(pa.int32()) if isinstance(kind, ArrayType) else pa.binary()
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                made = pa.array([convert(tokenizer, v) for v in _values(rows.column(at))], of)
                columns = [c for i, c in enumerate(rows.columns) if not (clash and i == at)]
                yield pa.RecordBatch.from_arrays([*columns, made], names=schema.names)

    return df.select(*kept).mapInArrow(run, schema)


def _values(column: pa.Array) -> Iterator:
    """The column's values one by one; ids as flat arrays rather than lists of objects."""
    if pa.types.is_list(column.type):
        flat = column.values.to_numpy(zero_copy_only=False)
        for i, null in enumerate(column.is_null().to_pylist()):
            yield None if null else flat[column.offsets[i].as_py() : column.offsets[i + 1].as_py()].tolist()
    else:
        for v in column:
            yield v.as_py()


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of ``text`` as an array column; null text gives an empty array."""
    return _with_column(df, ranks, text, ids, ArrayType(IntegerType()), lambda t, v: t.encode(v or ""), True)


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that ``ids`` stand for; null ids give no bytes.  The bytes need not be valid UTF-8."""
    return _with_column(df, ranks, ids, decoded, BinaryType(), lambda t, v: t.decode(v or ()), False)
