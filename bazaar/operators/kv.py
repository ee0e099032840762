"""The key/value feed: raw ``key<TAB>value`` lines, landed records, and ``{k, v}`` documents.

Keys and values are kept exactly as written: no trimming, case folding or
Unicode normalisation anywhere in this module.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.json import is_object, vtype, with_parsed
from bazaar.functions.text import nfc

KV_TOPIC = "kv-lines"


# ------------------------------------------------------------------ raw lines

def _trimmed_line(value: Column) -> Column:
    """The line without one trailing carriage return and then without trailing tabs."""
    no_cr = F.regexp_replace(value, r"\r\z", "")
    return F.regexp_replace(no_cr, r"\t+\z", "")


def split_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``key``, ``val`` and ``reason`` to raw lines.

    After dropping one trailing CR and all trailing tabs, a line without a
    tab is rejected (``reason = 'no_tab'``); this covers ``k<TAB>``, a line
    without a tab and a blank line.  Otherwise ``key`` is the text before the
    first tab and ``val`` the text up to the second; further fields are
    ignored.  Empty keys and values are kept.
    """
    t = _trimmed_line(F.col(value_col))
    parts = F.split(t, "\t", 3)
    has_tab = F.instr(t, "\t") > 0
    return lines.select(
        F.col(value_col).alias("line"),
        F.when(has_tab, F.get(parts, 0)).alias("key"),
        F.when(has_tab, F.get(parts, 1)).alias("val"),
        F.when(~has_tab, F.lit("no_tab")).alias("reason"),
    )


def good_lines(split: DataFrame) -> DataFrame:
    """Parsed pairs of good lines, repeats kept."""
    return split.filter(F.col("reason").isNull()).select("key", "val")


def rejected_lines(split: DataFrame) -> DataFrame:
    """Lines that could not be split, raw, with the reason."""
    return split.filter(F.col("reason").isNotNull()).select("line", "reason")


# ------------------------------------------------------------- landed records

def decode_utf8(b: Column) -> Column:
    """Bytes decoded as UTF-8; invalid sequences become U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(b.cast("string"))


def one_per_record(records: DataFrame, ident: list[str]) -> DataFrame:
    """One row per record identity (rows captured twice are identical copies)."""
    return records.dropDuplicates(ident)


def landed_kv(records: DataFrame, topic: str = KV_TOPIC) -> DataFrame:
    """Landed kv rows of a topic: key, val, partition, offset, timestamp; one per (partition, offset)."""
    rows = records.filter(F.col("topic") == topic).select("key", "value", "partition", "offset", "timestamp")
    rows = one_per_record(rows, ["partition", "offset"])
    return rows.select(
        decode_utf8(F.col("key")).alias("key"), decode_utf8(F.col("value")).alias("val"),
        "partition", "offset", "timestamp",
    )


def distinct_pairs(kv: DataFrame) -> DataFrame:
    """Distinct (key, val) pairs; NULLs compare equal.  A partial aggregate: repeats collapse map-side."""
    return kv.select("key", "val").distinct()


def key_conflicts(kv: DataFrame) -> DataFrame:
    """Keys with at least two distinct values (NULL counts as one), with value and record counts.

    Two partial aggregates: (key, val) first, so a hot key with many
    repeated records reaches its reducer as one row per distinct value.
    """
    per_pair = kv.filter(F.col("key").isNotNull()).groupBy("key", "val").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_pair.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_values"), F.sum("n").cast("bigint").alias("n_records")
    )
    return per_key.filter(F.col("n_values") >= 2)


def value_history(kv: DataFrame) -> DataFrame:
    """Per key, every distinct value with its first and last create time, record count and order.

    ``seq`` numbers a key's values by first appearance (ties on the value).
    Repeated records collapse in a partial aggregate first.  Values are then
    numbered within each hour and hours numbered on from the ones before, so
    a key of very many values is not sorted by one task.
    """
    per_value = kv.filter(F.col("key").isNotNull()).groupBy("key", "val").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("n_records"),
    )
    per_value = per_value.withColumn("hour", F.date_trunc("hour", "first_seen"))
    before = F.sum("n").over(Window.partitionBy("key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = per_value.groupBy("key", "hour").agg(F.count(F.lit(1)).alias("n"))
    hours = hours.select(F.col("key").alias("k"), F.col("hour").alias("h"), F.coalesce(before, F.lit(0)).alias("before"))
    w = Window.partitionBy("key", "hour").orderBy("first_seen", F.asc_nulls_first("val"))
    in_hour = per_value.withColumn("place", F.row_number().over(w))
    numbered = in_hour.join(hours, (F.col("key") == F.col("k")) & F.col("hour").eqNullSafe(F.col("h")))
    return numbered.withColumn("seq", (F.col("before") + F.col("place")).cast("int")).select(
        "key", "seq", "val", "first_seen", "last_seen", "n_records"
    )


def preview(kv: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows by key, val, partition, offset (NULLs first, code-point order), ranked.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps n
    rows and the driver merges them, so only the n-row result is ranked.
    """
    order = [F.asc_nulls_first(c) for c in ("key", "val", "partition", "offset")]
    top = kv.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        F.col("rank").cast("int"), "key", "val", "partition", "offset"
    )


# ------------------------------------------------------------------ documents

def encode_kv_source(key: Column, val: Column) -> Column:
    """Compact JSON ``{"k": key, "v": val}`` with k first; NULL becomes JSON null."""
    return F.to_json(F.struct(key.alias("k"), val.alias("v")), {"ignoreNullFields": "false"})


def numbered_copies(counts: DataFrame, key_cols: list[str], n_col: str = "n", chunk: int = 10_000) -> DataFrame:
    """Expand ``(key, n)`` rows into n rows numbered 1..n per key.

    ``counts`` may hold several rows per key (one per salt); their numbers
    continue one another, ordered by the salt, so every key always gets
    exactly 1..total whatever the input layout.  The cumulative window runs
    over the salted count rows only, and the expansion is spread over the
    salts, so a key holding a large share of the rows is not numbered by a
    single task.  Numbers are made ``chunk`` at a time, which bounds the arrays.
    """
    w = Window.partitionBy(*key_cols).orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("first", F.coalesce(F.sum(n_col).over(w), F.lit(0)) + 1)
    last = (F.col("first") + F.col(n_col) - 1).alias("last")
    chunks = starts.select(*key_cols, last, F.explode(F.sequence("first", F.col("first") + F.col(n_col) - 1, F.lit(chunk).cast("bigint"))).alias("from"))
    numbers = F.sequence("from", F.least(F.col("from") + chunk - 1, F.col("last")))
    return chunks.select(*key_cols, F.explode(numbers).alias("occurrence"))


def kv_documents(kv: DataFrame, index: str, load_id: str, salts: int = 64) -> DataFrame:
    """Search documents for landed kv rows: _index, load_id, _id, _source.

    One document per row; equal rows give equal sources and all are kept.
    ``_id`` hashes (load_id, _source, occurrence number of that source in the
    load), so loading the same rows again yields the same ids.
    """
    src = kv.select(encode_kv_source(F.col("key"), F.col("val")).alias("_source"))
    salted = src.withColumn("salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)))
    counts = salted.groupBy("_source", "salt").agg(F.count(F.lit(1)).alias("n"))
    numbered = numbered_copies(counts, ["_source"])
    doc_id = F.sha2(F.concat_ws("\u0000", F.lit(load_id), F.col("_source"), F.col("occurrence").cast("string")), 256)
    return numbered.select(
        F.lit(index).alias("_index"), F.lit(load_id).alias("load_id"), doc_id.alias("_id"), "_source"
    )


def decode_kv_documents(docs: DataFrame) -> DataFrame:
    """Decode ``_source`` to key and val, with a reason for documents that cannot be decoded.

    Good: strict JSON, an object at the top, ``k`` and ``v`` each absent
    (read as '') or a JSON string.  Reasons, first failing: ``invalid_json``,
    ``not_object``, ``bad_k``, ``bad_v``.  Output: _index, _id, key, val, reason.
    """
    d = with_parsed(docs, "doc", "_source")
    tk, tv = vtype(F.col("doc"), "$.k"), vtype(F.col("doc"), "$.v")
    reason = (
        F.when(F.col("doc").isNull(), F.lit("invalid_json"))
        .when(~is_object(F.col("doc")), F.lit("not_object"))
        .when(tk.isNotNull() & (tk != "STRING"), F.lit("bad_k"))
        .when(tv.isNotNull() & (tv != "STRING"), F.lit("bad_v"))
    )
    d = d.withColumn("reason", reason)
    good = F.col("reason").isNull()
    key = F.when(good, F.coalesce(F.variant_get("doc", "$.k", "string"), F.lit("")))
    val = F.when(good, F.coalesce(F.variant_get("doc", "$.v", "string"), F.lit("")))
    return d.select("_index", "_id", key.alias("key"), val.alias("val"), "reason", "_source")


def networks_by_place(pairs: DataFrame) -> DataFrame:
    """(place, level, n_networks): different keys per place, for every level that the values name.

    A value lists places from the narrowest to the widest, separated by
    commas; each of its endings is a place.  Keys are compared trimmed and in
    lower case.  Repeats collapse in each task, then once per key and place,
    so one shuffle counts all levels, however deep the lists are.
    """
    names = F.filter(F.transform(F.split(nfc(F.col("val")), ","), lambda n: F.trim(n)), lambda n: n != "")
    lines = pairs.select(F.lower(F.trim("key")).alias("network"), names.alias("names")).where("network != ''").distinct()
    endings = F.transform(F.sequence(F.lit(1), F.size("names")), lambda i: F.struct(F.array_join(F.slice("names", i, F.size("names")), ",").alias("place"), (F.size("names") - i + 1).alias("level")))
    places = lines.where(F.size("names") > 0).select("network", F.explode(endings).alias("p")).select("network", "p.*").distinct()
    return places.groupBy("place", "level").agg(F.count("*").alias("n_networks"))
