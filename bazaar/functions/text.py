"""Word tokens and BM25 relevance, as a search index's standard analyzer and scorer give them.

A token is a maximal run of letters, combining marks and digits of the
lower-cased text (``[\\p{L}\\p{M}\\p{N}]+``).  Where a query asks for it the
text is first put in Unicode NFC form, so composed and decomposed accents
give the same tokens.  Everything runs inside the JVM.
"""

from __future__ import annotations

import math
import unicodedata

import regex
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from bazaar.plans.workspace import run_dir

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_PY_TOKEN = regex.compile(TOKEN_PATTERN)

# BM25 parameters of the common search-engine default.
BM25_K1 = 1.2
BM25_B = 0.75


def nfc(text: Column) -> Column:
    """Unicode NFC form of a text (NULL stays NULL).

    Spark has no function for it, but comes with the ICU library, which has.
    ASCII text is in that form already.
    """
    composed = F.try_reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))
    return F.when(F.octet_length(text) == F.char_length(text), text).otherwise(composed)


def tokens(text: Column, normalize: bool = False) -> Column:
    """ARRAY<STRING> of the word tokens of ``text``; NULL text gives NULL."""
    src = nfc(text) if normalize else text
    return F.regexp_extract_all(F.lower(src), F.lit(TOKEN_PATTERN), 0)


def query_tokens(q: str | None, normalize: bool = False) -> list[str]:
    """Distinct tokens of a query string, in first-seen order (a parameter, not data)."""
    if q is None:
        return []
    if normalize:
        q = unicodedata.normalize("NFC", q)
    seen: dict[str, None] = {}
    for t in _PY_TOKEN.findall(q.lower()):
        seen.setdefault(t, None)
    return list(seen)


def match_tokens(doc_tokens: Column, q_tokens: list[str], operator: str = "or") -> Column:
    """True when the token array shares one ('or') or all ('and') of the query tokens.

    A query or a document without tokens matches nothing.
    """
    if not q_tokens:
        return F.lit(False)
    q = F.array(*[F.lit(t) for t in q_tokens])
    if operator == "or":
        return F.coalesce(F.arrays_overlap(doc_tokens, q), F.lit(False))
    if operator == "and":
        return F.coalesce(F.size(F.array_except(q, doc_tokens)) == 0, F.lit(False)) & (F.size(doc_tokens) > 0)
    raise ValueError(f"operator must be 'or' or 'and', not {operator!r}")


def _equals(token: str):
    """A one-argument lambda for ``F.filter`` keeping array elements equal to ``token``."""
    return lambda x: x == F.lit(token)


def bm25_hits(docs: DataFrame, fields: dict[str, float], q_tokens: list[str]) -> DataFrame:
    """The rows of ``docs`` sharing a token with the query, with ``score``: the weighted sum of BM25 over ``fields``.

    ``fields`` maps token-array columns, which the result drops, to weights.
    ``docs`` is the whole scoring set.  Per field, ``N`` counts rows with a
    non-empty array, ``n(t)`` those containing ``t``, and ``avgdl`` is the mean
    token count over the ``N``.  One pass reads the texts: it reduces each to
    its length and its count of every query token, gathers these totals on the
    way and stores the hits, which are then scored from the stored counts.
    """
    if not q_tokens:
        return docs.filter(F.lit(False)).drop(*fields).withColumn("score", F.lit(0.0))
    counts: dict[str, Column] = {}
    totals = []
    for i, col in enumerate(fields):
        counts[f"_len{i}"] = F.coalesce(F.size(col), F.lit(0))
        counts[f"_tf{i}"] = F.array(*[F.coalesce(F.size(F.filter(col, _equals(t))), F.lit(0)) for t in q_tokens])
        totals += [F.count(F.when(F.col(f"_len{i}") > 0, 1)).alias(f"N{i}"), F.sum(f"_len{i}").alias(f"len{i}")]
        totals += [F.count(F.when(F.col(f"_tf{i}")[j] > 0, 1)).alias(f"n{i}_{j}") for j in range(len(q_tokens))]
    seen = Observation()
    any_hit = F.array_max(F.flatten(F.array(*[f"_tf{i}" for i in range(len(fields))]))) > 0
    hits = docs.withColumns(counts).drop(*fields).observe(seen, *totals).filter(any_hit)
    path = run_dir(docs.sparkSession, "search_hits")
    hits.write.parquet(path)
    total = {k: v or 0 for k, v in seen.get.items()}
    score = F.lit(0.0)
    for i, weight in enumerate(fields.values()):
        n_docs = total.get(f"N{i}", 0)
        length = F.col(f"_len{i}") / F.lit(total[f"len{i}"] / n_docs if n_docs else 1.0)
        field = F.lit(0.0)
        for j in range(len(q_tokens)):
            n_t = total.get(f"n{i}_{j}", 0)
            idf = math.log(1.0 + (n_docs - n_t + 0.5) / (n_t + 0.5))
            tf = F.col(f"_tf{i}")[j].cast("double")
            field = field + F.lit(idf) * tf * F.lit(BM25_K1 + 1.0) / (tf + BM25_K1 * (1.0 - BM25_B + BM25_B * length))
        score = score + F.lit(float(weight)) * field
    kept = [c for c in docs.columns if c not in fields]
    return docs.sparkSession.read.schema(hits.schema).parquet(path).select(*kept, score.alias("score"))
