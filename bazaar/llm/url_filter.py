"""URL filters: host and path rules, and a weighted vocabulary for the URLs no rule covers.

An Aho-Corasick automaton finds every vocabulary term in one pass over a
URL, whatever the vocabulary's size; percent escapes are read as what they stand
for.  A term counts where no letter or digit touches it but those of other
terms: ``essex`` holds no ``sex``, ``freesex`` does.  One strict term or
``soft_limit`` different soft terms reject a URL.

Defined results: a null URL or one without ``://`` has an empty host and
path, no terms, and is allowed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that alone mark a site as unwanted: adult content, gambling, counterfeit drugs, spam, stolen software.
STRICT = """
blackjack camgirl camgirls casino casinos cialis crackz escorts gambling hentai jackpots kamagra keygen keygens levitra malware milf nsfw nudes
phishing porn porno pornos porns roulette serialz sexcam sexcams sexshop spam sportsbet sportsbetting striptease tramadol viagra warez webcamsex xxx
""".split()
#: Terms that are harmless alone and telling together.
SOFT = """
adult ads advert affiliate amateur babes banner bet bets betting binary bonus cam cams cheap click clicks coupon crack cracked credit crypto dating deal
deals diet discount download earn erotic escort fast free girls hookup hot instant jackpot keto lingerie live loan loans lottery luxury meds money naked nude
nulled odds online payday pharmacy pill pills poker popup promo replica rx serial sex sexy singles slot slots stake steroids strip teen torrent torrents
track tracker tracking watches webcam weightloss win winner
""".split()
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty when there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest of ``rules`` that fits, or null.

    A rule ``example.net/en/`` fits the host ``example.net`` and its
    subdomains where the path starts with ``/en/``.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, slash, start = rule.partition("/")
        fits.append(F.when(((host == site) | host.endswith("." + site)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def terms_in(url: str, automaton: ahocorasick.Automaton) -> set[str]:
    """The automaton's terms in a URL that stand alone or side by side."""
    text = f" {unquote(url).lower()} "
    found = sorted((end + 1 - len(term), end + 1, term) for end, term in automaton.iter(text))
    starts, ends = set(), set()
    for a, b, _ in found:
        if not text[a - 1].isalnum() or a in starts:
            starts |= {a, b}
    for a, b, _ in sorted(found, key=lambda f: -f[1]):
        if not text[b].isalnum() or b in ends:
            ends |= {a, b}
    return {term for a, b, term in found if a in starts and b in ends}


def count_terms(df: DataFrame, url: str = "url", strict: Iterable[str] = STRICT, soft: Iterable[str] = SOFT) -> DataFrame:
    """Add ``strict_terms`` and ``soft_terms``: the different terms found in each URL, sorted."""
    added = ("strict_terms", "soft_terms")
    weights = {t: 0 for t in strict} | {t: 1 for t in soft}
    kept = [c for c in df.columns if c not in added]
    at = kept.index(url)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for term in weights:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for batch in batches:
            found: tuple[list, list] = ([], [])
            for value in batch.column(at).to_pylist():
                terms = terms_in(value, automaton) if value and weights else ()
                for i in (0, 1):
                    found[i].append(sorted(t for t in terms if weights[t] == i))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(f, pa.list_(pa.string())) for f in found)], names=[*kept, *added])

    schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept] + [f"{c} array<string>" for c in added])
    return df.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(run, schema)


def rejected(soft_limit: int = 2) -> Column:
    """Whether the terms that ``count_terms`` found reject a URL."""
    return (F.size("strict_terms") > 0) | (F.size("soft_terms") >= soft_limit)
