"""Joins documents whose sets of word shingles have a Jaccard similarity of at least a threshold.

Candidates meet under MinHash keys (see ``near_sets``).  Within a task, a
signature tree finds the links: documents are ordered by set size, a leaf
holds a few of them, and each node has the size range of its documents and
their token bitmaps combined by OR.  Two nodes are compared from the root
down.  Their bitmaps and sizes bound how many shingles any document of one can
share with any of the other; where the bound is too small for the threshold,
or all documents of both are connected already, the pair of nodes is dropped.
Documents in leaves that remain are compared exactly.

Defined results: a text without words, or null, has an empty set and links to
nothing; a text of fewer words than a shingle is one shingle; repeated rows
are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from bazaar.llm import near_sets

LEAF = 8


class SignatureTree:
    """A binary tree over sets ordered by size; node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.size = np.array([len(s) for s in sets])
        bits = 1 << max(9, int(64 * self.size.max() - 1).bit_length())  # a leaf's bitmap stays sparse
        if len(sets) * bits > 1 << 28:  # at most 32 MB of bitmaps
            bits = max(512, 1 << ((1 << 28) // len(sets)).bit_length() - 1)
        own = np.zeros((len(sets), bits // 64), np.uint64)
        for row, s in zip(own, sets):
            slot = s & np.uint64(bits - 1)
            np.bitwise_or.at(row, (slot >> np.uint64(6)).astype(np.int64), np.uint64(1) << (slot & np.uint64(63)))
        # Shingles that share a bit with another of their set: by so many a count of common bits may fall short.
        self.hidden = self.size - np.bitwise_count(own).sum(axis=1, dtype=np.int64)
        self.own = own
        self.nodes: dict[int, tuple[int, int, np.ndarray, int, int, int]] = {}
        self._build(0, 0, len(sets))

    def _build(self, node: int, low: int, high: int) -> None:
        if high - low <= LEAF:
            bitmap = np.bitwise_or.reduce(self.own[low:high], axis=0)
        else:
            middle = (low + high) // 2
            self._build(2 * node + 1, low, middle)
            self._build(2 * node + 2, middle, high)
            bitmap = self.nodes[2 * node + 1][2] | self.nodes[2 * node + 2][2]
        self.nodes[node] = (low, high, bitmap, int(self.size[low]), int(self.size[high - 1]), int(self.hidden[low:high].max()))

    def may_link(self, a: int, b: int, percent: int) -> bool:
        """Whether a set of node ``a`` and one of node ``b`` can be similar enough."""
        _, _, bits_a, low_a, high_a, hidden_a = self.nodes[a]
        _, _, bits_b, low_b, high_b, hidden_b = self.nodes[b]
        if 100 * high_a < percent * low_b or 100 * high_b < percent * low_a:
            return False
        common = int(np.bitwise_count(bits_a & bits_b).sum()) + min(hidden_a, hidden_b)
        return (100 + percent) * min(common, high_a, high_b) >= percent * (low_a + low_b)


def tree_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Positions of linked sets, enough of them to connect all that links connect."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sets = [sets[i] for i in order]
    similar = lambda common, i, j: 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common)
    if len(sets) == 2:
        if 100 * len(sets[0]) >= percent * len(sets[1]) and similar(len(np.intersect1d(*sets, assume_unique=True)), 0, 1):
            yield order[0], order[1]
        return
    size = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(size)[:-1]])
    marked, forest = np.zeros(codes.max() + 1, bool), near_sets.Forest(len(sets))

    def compare(i: int, low: int, high: int) -> Iterator[tuple[int, int]]:
        """Links of set ``i`` to sets in ``low:high`` that it isn't connected to."""
        if (forest.label[low:high] == forest.label[i]).all():
            return
        first, last = starts[low], starts[high - 1] + size[high - 1]
        common = near_sets.overlaps(codes[first:last], starts[low:high] - first, codes[starts[i] : starts[i] + size[i]], marked)
        for j in np.flatnonzero(100 * common >= percent * (size[low:high] + size[i] - common)) + low:
            if forest.join(i, int(j)):
                yield order[i], order[j]

    # Near copies of one text are mostly alike to a middle one of them; what it connects needs no further comparison.
    yield from compare(len(sets) // 2, 0, len(sets))
    if not forest.label.any():
        return
    tree = SignatureTree(sets)
    pairs = [(0, 0)]
    while pairs:
        a, b = pairs.pop()
        low_a, high_a, *_ = tree.nodes[a]
        low_b, high_b, *_ = tree.nodes[b]
        labels = forest.label[low_a:high_a]
        if (labels == labels[0]).all() and (forest.label[low_b:high_b] == labels[0]).all():
            continue
        if a != b and not tree.may_link(a, b, percent):
            continue
        if 2 * a + 1 in tree.nodes and (high_a - low_a >= high_b - low_b or 2 * b + 1 not in tree.nodes):
            left, right = 2 * a + 1, 2 * a + 2
            pairs += [(left, left), (right, right), (left, right)] if a == b else [(left, b), (right, b)]
        elif 2 * b + 1 in tree.nodes:
            pairs += [(a, 2 * b + 1), (a, 2 * b + 2)]
        else:
            for i in range(low_a, high_a):
                yield from compare(i, low_b, high_b)


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80, words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row; ``doc_id`` may be of any type with an order, integers become long.

    ``component_id`` is the smallest id that links of at least ``percent``
    similarity lead to, the row's own where it has none.
    """
    own = F.col(doc_id).cast("long") if isinstance(docs.schema[doc_id].dataType, IntegralType) else F.col(doc_id)
    texts = docs.select(own.alias("id"), F.col(text).alias("text"))
    found = near_sets.alike(texts, lambda sets: tree_links(sets, percent), words=words)
    return found.select(F.col("id").alias(doc_id), "n_shingles", F.col("component").alias("component_id"))
