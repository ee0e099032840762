"""Quality rules: text statistics, and the documents whose statistics do not fit their language and source.

Peers are the documents of one language and source.  For each peer group the
minimum-covariance-determinant estimate gives the centre and spread of the
half of the group that lies closest together, so junk cannot pull the
estimate towards itself, even where a large share of a source is junk.  A
document is an outlier when its squared Mahalanobis distance from its peers
passes ``cutoff``.

The estimate starts from several places and keeps the one whose covariance has
the least determinant.  Each step is one aggregation over the narrow table of
statistics: distances, their median per group, then mean and covariance of the
nearer half.  Only sums leave a task, so a group of any size is never
gathered.  Groups under ``least`` documents are judged together with the
other small sources of their language, and those with all small ones.

Defined results: null text counts as empty; null language or source is a
value like any other; repeated rows are judged one by one; texts under
``min_words`` words or too few peers give no distance and no outlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.storage import stored
from bazaar.llm.words import Splitter, texts_in_slices

COUNTS = ("n_words", "word_chars", "n_symbols", "n_marks", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")
_BYTE = np.arange(256)
_SYMBOL = np.isin(_BYTE, np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = (_BYTE >= 0x41) & (_BYTE <= 0x5A)
_MARK = (_BYTE > 0x20) & (_BYTE < 0x7F) & ~_SYMBOL & ~np.isin(_BYTE, np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", np.uint8))
_SPACE = b" \t\n\r\x0b\x0c"


def repeated_words(grams: np.ndarray, n: int) -> int:
    """Words inside ``n``-word windows that occur twice or more; ``grams`` are the hashes of a text's windows."""
    ordered = np.sort(grams)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    step = np.zeros(len(grams) + n, np.int64)
    at = np.flatnonzero(np.isin(grams, twice))
    step[at] += 1
    step[at + n] -= 1
    return int((np.cumsum(step) > 0).sum())


def with_statistics(df: DataFrame, text: str = "text", window: int = 5) -> DataFrame:
    """``df`` with the counts in ``COUNTS`` (columns of those names are replaced).

    Words are runs without ASCII white space.  ``n_marks`` counts ASCII
    punctuation, ``n_capitals`` A-Z, ``n_lines`` lines with a word, and
    ``n_dup_lines`` those equal to an earlier line.
    """
    kept = [text, *(c for c in df.columns if c != text and c not in COUNTS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Splitter("space", lower=False)
        chars = ~split.apart & ((_BYTE < 0x80) | (_BYTE >= 0xC0))
        for batch in batches:
            for row, data, offsets in texts_in_slices(batch.column(0)):
                words = split(data, offsets)
                grams = words.grams(window)
                sums = []
                for kind in (chars, _SYMBOL, _MARK, _CAPITAL):
                    total = np.zeros(len(data) + 1, np.int64)
                    np.cumsum(kind[data], out=total[1:])
                    sums.append(np.diff(total[offsets]))
                rest = []
                for i, (f, c) in enumerate(zip(words.first[:-1].tolist(), words.count.tolist())):
                    lines = [x for x in data[offsets[i] : offsets[i + 1]].tobytes().split(b"\n") if x.strip(_SPACE)]
                    rest.append((len(lines), len(lines) - len(set(lines)), repeated_words(grams[f : f + c - window + 1], window) if c > window else 0))
                counts = [words.count, *sums, *np.array(rest, np.int64).T]
                others = [c.slice(row, len(rest)) for c in batch.columns]
                yield pa.RecordBatch.from_arrays([*others, *(pa.array(c, pa.int64()) for c in counts)], names=[*kept, *COUNTS])

    schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept] + [f"{c} bigint" for c in COUNTS])
    return df.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(run, schema)


def features() -> list[Column]:
    """The statistics as rates, on scales where clean texts spread evenly."""
    per_word = lambda c: F.log1p(F.col(c) / F.col("n_words"))
    return [
        F.log(F.col("word_chars") / F.col("n_words")),
        per_word("n_symbols"),
        per_word("n_marks"),
        per_word("n_capitals"),
        F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        F.col("n_repeat_words") / F.col("n_words"),
    ]


#: The least standard deviation each feature is taken to have.  It keeps one that is constant among clean
#: texts, such as the rate of symbols, from making the smallest trace an outlier.
_FLOORS = np.array([0.1, 0.05, 0.05, 0.1, 0.1, 0.05])
#: The 0.999 quantile of the chi-squared distribution with as many degrees of freedom as ``features`` has entries.
CUTOFF = 22.46
#: What makes the covariance of the nearer half of six normal variables that of the whole.
CONSISTENCY = 1.784
#: Words at which a text's own statistics weigh as much as their noise.
NOISE_WORDS = 50


def _distance(x: list[Column], fit: Column) -> Column:
    """Squared Mahalanobis distance; ``fit`` holds the centre, then the inverse covariance row by row."""
    n = len(x)
    r = [x[i] - fit[i] for i in range(n)]
    return sum((r[i] * r[j] * fit[n + i * n + j] for i in range(n) for j in range(n)), F.lit(0.0))


def _inverted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(peer, start, centre, covariance) to (peer, start, fit, det), with the features' floors on the diagonal; ``det`` is a logarithm."""
    for batch in batches:
        fits, dets = [], []
        for centre, covariance in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            n = len(centre)
            spread = np.array(covariance).reshape(n, n) * CONSISTENCY + np.diag(_FLOORS**2)
            fits.append([*centre, *np.linalg.inv(spread).ravel().tolist()])
            dets.append(float(np.linalg.slogdet(spread)[1]))
        columns = [batch.column(0), batch.column(1), pa.array(fits, pa.list_(pa.float64())), pa.array(dets, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, names=["peer", "start", "fit", "det"])


_FIT = "peer string, start int, fit array<double>, det double"
_NAMES = [f"x{i}" for i in range(len(_FLOORS))]


def _moments(rows: DataFrame) -> DataFrame:
    """(peer, start, fit, det) of the rows of each peer group and start."""
    centre = F.array(*(F.avg(c) for c in _NAMES))
    covariance = F.array(*(F.covar_pop(a, b) for a in _NAMES for b in _NAMES))
    return rows.groupBy("peer", "start").agg(centre.alias("centre"), covariance.alias("covariance")).mapInArrow(_inverted, _FIT)


def _nearer_half(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """(peer, start, fit, det) of the half of each group that lies nearest to each of its ``fits``.

    The fits and the medians are written tables of one row a group and start, so that
    Spark knows their size and sends them to the rows instead of moving the rows.
    """
    x = [F.col(c) for c in _NAMES]
    near = rows.join(fits.select("peer", "start", "fit"), "peer").select("peer", "start", *x, _distance(x, F.col("fit")).alias("d"))
    half = stored(near.groupBy("peer", "start").agg(F.percentile_approx("d", 0.5).alias("half")), "quality-half")
    return stored(_moments(near.join(half, ["peer", "start"]).where("d <= half")), "quality-fit")


def _starts(rows: DataFrame, least: int, subsets: int) -> DataFrame:
    """First fits: around the medians, of the whole group, and of ``subsets`` random sets of some 20 rows."""
    medians = [F.percentile_approx(c, 0.5) for c in _NAMES]
    groups = rows.groupBy("peer").agg(F.count("*").alias("n"), F.array(*medians).alias("centre")).where(F.col("n") >= least)
    groups = stored(groups, "quality-groups")
    none = F.array_repeat(F.lit(0.0), len(_NAMES) ** 2)
    middle = groups.select("peer", F.lit(0).alias("start"), "centre", none.alias("covariance")).mapInArrow(_inverted, _FIT)
    drawn = F.array(F.lit(1), *(F.when(F.pmod(F.xxhash64(F.lit(i), *_NAMES), F.ceil(F.col("n") / 20)) == 0, i + 2) for i in range(subsets)))
    sets = rows.join(groups.select("peer", "n"), "peer").select("peer", *_NAMES, F.explode(F.array_compact(drawn)).alias("start"))
    return stored(middle.unionByName(_moments(sets)), "quality-fit")


def _least(fits: DataFrame) -> DataFrame:
    """The fit of least determinant of each peer group."""
    return fits.groupBy("peer").agg(F.min(F.struct("det", "start", "fit")).alias("best")).select("peer", "best.start", "best.fit", "best.det")


def _peer_groups(stats: DataFrame, least: int) -> DataFrame:
    """(lang, source, peer): the group in which each language and source is judged."""
    sizes = stats.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.when(F.col("n") < least, F.col("n"))
    pooled = sizes.withColumn("lang_n", F.sum(small).over(Window.partitionBy("lang")))
    own = F.to_json(F.struct("lang", "source"))
    by_lang = F.concat(F.lit("small "), F.to_json(F.struct("lang")))
    pooled = pooled.withColumn("peer", F.when(F.col("n") >= least, own).when(F.col("lang_n") >= least, by_lang))
    return pooled.select("lang", "source", F.coalesce("peer", F.lit("small")).alias("peer"))


def fit_peers(stats: DataFrame, least: int = 50, subsets: int = 2, steps: int = 20, min_words: int = 10) -> DataFrame:
    """(lang, source, fit): centre and inverse covariance of each language and source among ``stats``.

    Every start takes two steps towards the half of least covariance.  The best
    one of each group then goes on until its determinant falls by under a
    thousandth, for ``steps`` steps at most.
    """
    usable = stats.where(F.col("n_words") >= min_words)
    peers = stored(_peer_groups(usable, least), "quality-peers")
    rows = usable.select("lang", "source", *(f.alias(c) for f, c in zip(features(), _NAMES)))
    same = lambda a, b: a["lang"].eqNullSafe(b["lang"]) & a["source"].eqNullSafe(b["source"])
    rows = stored(rows.join(peers, same(rows, peers)).select("peer", *_NAMES), "quality-features")

    fits = _nearer_half(rows, _nearer_half(rows, _starts(rows, least, subsets)))
    falling = stored(_least(fits), "quality-fit")
    found = falling
    for _ in range(steps):
        last = falling.select("peer", F.col("det").alias("last"))
        falling = stored(_nearer_half(rows, falling).join(last, "peer").where("det < last - 0.001").drop("last"), "quality-fit")
        if falling.isEmpty():
            break
        found = found.unionByName(falling)
    return stored(peers.join(_least(found), "peer").select("lang", "source", "fit"), "quality-fit")


def judge(stats: DataFrame, fits: DataFrame, cutoff: float = CUTOFF, min_words: int = 10, most_repeated: float = 20) -> DataFrame:
    """``stats`` with ``base_failed``, ``distance`` and ``kept``.

    Texts of under ``min_words`` words, or with over ``most_repeated`` percent
    of their words in repeated windows, fail outright.  Of the rest those
    within ``cutoff`` are kept.  A short text's statistics are noisy, so its
    squared distance counts less: by n / (n + ``NOISE_WORDS``).
    """
    peers = fits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("fit").alias("_fit"))
    joined = stats.join(peers, stats["lang"].eqNullSafe(peers["_lang"]) & stats["source"].eqNullSafe(peers["_source"]), "left")
    weight = F.col("n_words") / (F.col("n_words") + NOISE_WORDS)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (
        joined.withColumn("base_failed", failed)
        .withColumn("distance", F.when(F.col("n_words") >= min_words, _distance(features(), F.col("_fit")) * weight))
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff))
        .drop("_lang", "_source", "_fit")
    )
