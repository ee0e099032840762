"""Key/value feed jobs: lines to a topic, landing by stream, indexing, and reports on the topic."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import addresses as ADDR
from bazaar.operators import kv as KV
from bazaar.operators import records as R
from bazaar.operators.search import ID_LOOKUPS, kv_candidates, kv_match_pairs
from bazaar.plans.workspace import run_dir, saved
from bazaar.sources.store import folder_store, send_partitions
from bazaar.sources.tables import path_exists, read_table, table_path
from bazaar.sources.text import read_text_lines
from bazaar.sources.topics import publish, read_records, stream_records
from bazaar.streaming import jobs as S
from bazaar.streaming.sinks import read_batches
from bazaar.streaming.totals import category_totals, read_category_totals

DEFAULT_QUERY = "2001:df7:c600::/48"

# Check SQL (DuckDB) over the landed tables registered as views under their names.
LANDED_KV_SQL = """
    SELECT DISTINCT decode(key) AS key, decode(value) AS val, "partition", "offset", "timestamp"
    FROM topic_records WHERE topic = 'kv-lines'
"""
DISTINCT_KV_SQL = f"SELECT DISTINCT key, val FROM ({LANDED_KV_SQL})"
KV_KEY_CONFLICTS_SQL = f"""
    SELECT key, count(DISTINCT coalesce(val, chr(0) || 'null')) AS n_values, count(*) AS n_records
    FROM ({LANDED_KV_SQL}) WHERE key IS NOT NULL
    GROUP BY key HAVING count(DISTINCT coalesce(val, chr(0) || 'null')) >= 2
"""
PREVIEW_LANDED_KV_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY key NULLS FIRST, val NULLS FIRST, "partition", "offset") AS INTEGER) AS rank,
           key, val, "partition", "offset"
    FROM ({LANDED_KV_SQL})
    ORDER BY rank LIMIT 20
"""
LIST_TOPIC_RECORDS_SQL = """
    SELECT DISTINCT "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp"
    FROM topic_records WHERE topic = 'catalog-items'
"""
LINES_TO_KV_TOPIC_SQL = """
    WITH t AS (SELECT rtrim(regexp_replace(value, '\r$', ''), chr(9)) AS line FROM feed_lines)
    SELECT split_part(line, chr(9), 1) AS key, split_part(line, chr(9), 2) AS val
    FROM t WHERE strpos(line, chr(9)) > 0
"""
UNIQUE_RECORDS_SQL = """
    SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", "timestampType" FROM topic_records
"""
RECORDS_PER_MINUTE_SQL = f"""
    SELECT topic, time_bucket(INTERVAL 1 minute, "timestamp") AS window_start, count(*) AS n_records,
           count(DISTINCT key) AS n_keys, count(*) FILTER (WHERE value IS NULL) AS n_null_values
    FROM ({UNIQUE_RECORDS_SQL}) GROUP BY topic, window_start
"""
KV_VALUE_HISTORY_SQL = f"""
    WITH v AS (
        SELECT key, val, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS n_records
        FROM ({LANDED_KV_SQL}) WHERE key IS NOT NULL GROUP BY key, val)
    SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY first_seen, val NULLS FIRST) AS INTEGER) AS seq,
           val, first_seen, last_seen, n_records
    FROM v
"""
LATE_TOPIC_RECORDS_SQL = """
    WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
    m AS (
        SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
        FROM r)
    SELECT topic, "partition", "offset", "timestamp", prior_max,
           (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lag_seconds
    FROM m WHERE (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 > 60
"""


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return KV.landed_kv(_records(spark, tables_dir))


# ----------------------------------------------------------- lines to a topic

def publish_lines(lines: DataFrame, topic_dir: str, quarantine_dir: str, topic: str = KV.KV_TOPIC) -> DataFrame:
    """Split lines, publish each good pair as a keyed message, quarantine the rest; return the pairs."""
    split = KV.split_lines(lines).persist()
    try:
        KV.rejected_lines(split).write.mode("overwrite").parquet(quarantine_dir)
        good = KV.good_lines(split)
        publish(good, topic_dir, topic, key="key", value="val")
        return good
    finally:
        split.unpersist()


def _feed(spark: SparkSession, tables_dir: str, lines_path: str | None) -> DataFrame:
    """Feed lines: the text files at ``lines_path``, or else the landed ``feed_lines`` table."""
    return read_text_lines(spark, lines_path) if lines_path else read_table(spark, tables_dir, "feed_lines")


def lines_to_kv_topic(spark: SparkSession, tables_dir: str, lines_path: str | None = None) -> DataFrame:
    """Parse feed lines, publish good pairs to the kv topic and return them as published."""
    out = run_dir(spark, "lines_to_topic")
    topic_dir = os.path.join(out, "topic")
    publish_lines(_feed(spark, tables_dir, lines_path), topic_dir, os.path.join(out, "rejected_lines"))
    recs = read_records(spark, topic_dir)
    return recs.select(KV.decode_utf8(F.col("key")).alias("key"), KV.decode_utf8(F.col("value")).alias("val"))


# ------------------------------------------------------------------- landing

def land_kv_topic(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                  counts_dir: str | None = None, trigger: dict | None = None, fmt: str = "parquet",
                  options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the kv landing stream over ``source`` until caught up; return the landed table.

    With ``fmt="kafka"`` the topic comes from a broker: ``options`` name it and
    may bound each batch (``maxOffsetsPerTrigger``), and ``source`` is not used.
    """
    q = S.land_kv(stream_records(spark, source, fmt, options, max_files_per_trigger), out_dir, checkpoint, counts_dir, trigger=trigger)
    q.awaitTermination()
    return read_landed(spark, out_dir)


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed kv table (empty when nothing has landed yet)."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], S.LANDED_KV_SCHEMA)
    return read_batches(spark, out_dir, S.LANDED_KV_SCHEMA).select("key", "val", "partition", "offset", "timestamp")


def kv_topic_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the kv topic with a restartable stream and return the landed rows."""
    out = run_dir(spark, "kv_landing")
    return land_kv_topic(spark, table_path(tables_dir, "topic_records"), os.path.join(out, "landed"),
                         os.path.join(out, "checkpoint"), os.path.join(out, "batch_counts"))


def replay_kv_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the topic once, then replay it from the earliest record into a new folder with a new checkpoint.

    The first output stays as it was; the replay's folder is returned.
    """
    source = table_path(tables_dir, "topic_records")
    first = run_dir(spark, "kv_landing")
    land_kv_topic(spark, source, os.path.join(first, "landed"), os.path.join(first, "checkpoint"))
    replay = run_dir(spark, "kv_replay")
    return land_kv_topic(spark, source, os.path.join(replay, "landed"), os.path.join(replay, "checkpoint"))


def stream_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records landed by each micro-batch of the kv landing stream."""
    out = run_dir(spark, "kv_landing")
    counts = os.path.join(out, "batch_counts")
    land_kv_topic(spark, table_path(tables_dir, "topic_records"), os.path.join(out, "landed"),
                  os.path.join(out, "checkpoint"), counts)
    return spark.read.parquet(counts).select("batch_id", "n_records", "logged_at")


# ------------------------------------------------------------- landed reports

def distinct_kv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (key, val) pairs of the landed feed."""
    return KV.distinct_pairs(_landed(spark, tables_dir))


def kv_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys carrying more than one distinct value."""
    return KV.key_conflicts(_landed(spark, tables_dir))


def preview_landed_kv(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n landed rows in key, val, partition, offset order."""
    return KV.preview(_landed(spark, tables_dir), n)


def networks_by_place(spark: SparkSession, tables_dir: str, lines_path: str | None = None) -> DataFrame:
    """Address prefixes of the feed per place, at every level from town to continent."""
    return KV.networks_by_place(KV.good_lines(KV.split_lines(_feed(spark, tables_dir, lines_path))))


def locate_addresses(spark: SparkSession, tables_dir: str, lines_path: str | None = None) -> DataFrame:
    """The place of every address that the feed or its topic names, by the narrowest network of the feed around it."""
    pairs = KV.good_lines(KV.split_lines(_feed(spark, tables_dir, lines_path)))
    networks = saved(ADDR.place_networks(pairs), "networks")
    sent = _records(spark, tables_dir).where(F.col("topic") == KV.KV_TOPIC).select(KV.decode_utf8(F.col("key")).alias("key"))
    named = ADDR.with_network(pairs.select("key").unionByName(sent).distinct())
    return ADDR.locate(named.select("address", "bits").distinct(), networks)


def kv_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed key, each value in order of first appearance with first and last sighting."""
    return KV.value_history(_landed(spark, tables_dir))


def list_topic_records(spark: SparkSession, tables_dir: str, topic: str = "catalog-items") -> DataFrame:
    """Every record of one topic, once, with decoded key and value."""
    recs = _records(spark, tables_dir).filter(F.col("topic") == topic)
    once = KV.one_per_record(recs, ["partition", "offset"])
    return once.select("partition", "offset", KV.decode_utf8(F.col("key")).alias("key"),
                       KV.decode_utf8(F.col("value")).alias("value"), "timestamp")


def index_landed(landed: DataFrame, path: str, index: str, load_id: str) -> None:
    """Store kv documents partitioned by index and load; reloading a load replaces only that load."""
    docs = KV.kv_documents(landed, index, load_id)
    (docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**ID_LOOKUPS)
     .partitionBy("_index", "load_id").parquet(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Documents stored by ``index_landed``: _index, load_id, _id, _source."""
    return (spark.read.schema("_id string, _source string, _index string, load_id string")
            .parquet(path).select("_index", "load_id", "_id", "_source"))


def landed_kv_to_index(spark: SparkSession, tables_dir: str, index: str = "kv", load_id: str = "load-1") -> DataFrame:
    """Index the landed kv rows as {k, v} documents with stable ids, twice, and return the index.

    The second load of the same ``load_id`` replaces the first, so the index
    holds each document once.
    """
    path = os.path.join(run_dir(spark, "kv_index"), "documents")
    landed = _landed(spark, tables_dir)
    index_landed(landed, path, index, load_id)
    index_landed(landed, path, index, load_id)
    return read_index(spark, path)


def kv_end_to_end(spark: SparkSession, tables_dir: str, q: str = DEFAULT_QUERY, operator: str = "or",
                  lines_path: str | None = None) -> DataFrame:
    """Lines -> topic -> landing stream -> index -> match -> distinct (key, val) pairs."""
    out = run_dir(spark, "kv_end_to_end")
    topic_dir = os.path.join(out, "topic")
    publish_lines(_feed(spark, tables_dir, lines_path), topic_dir, os.path.join(out, "rejected_lines"))
    landed = land_kv_topic(spark, topic_dir, os.path.join(out, "landed"), os.path.join(out, "checkpoint"))
    index_dir = os.path.join(out, "index")
    index_landed(landed, index_dir, "kv", "end-to-end")
    docs = read_index(spark, index_dir)
    return kv_match_pairs(kv_candidates(docs, "kv"), q, operator)


def send_partitions_to_store(spark: SparkSession, tables_dir: str, partitions: int = 16) -> DataFrame:
    """Send landed kv documents to a store from ``partitions`` tasks; sent and failed per partition."""
    docs = KV.kv_documents(_landed(spark, tables_dir), "kv", "store")
    store_dir = os.path.join(run_dir(spark, "store"), "kv")
    return send_partitions(docs.select("_id", "_source"), folder_store(store_dir), partitions)


# ---------------------------------------------------------------- record reports

def late_topic_records(spark: SparkSession, tables_dir: str, threshold: float = 60.0) -> DataFrame:
    """Records whose create time lags earlier records of their partition by more than ``threshold`` seconds."""
    return R.late_records(_records(spark, tables_dir), threshold)


def approx_distinct_keys_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records, and estimated distinct keys and values."""
    return R.distinct_estimates(_records(spark, tables_dir))


def kv_pairs_by_period(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """How many distinct pairs the feed carries in each period of ``days``, and how many come back from the one before.

    One small summary per day is stored; the periods come from these alone.
    """
    records = _records(spark, tables_dir).where(F.col("topic") == KV.KV_TOPIC)
    return R.pairs_by_period(saved(R.pairs_per_day(records), "pairs-per-day"), days)


def dedupe_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the captured topic and emit each record once; return the append-only output."""
    out = run_dir(spark, "dedupe")
    path = os.path.join(out, "records")
    q = S.dedupe_records(stream_records(spark, table_path(tables_dir, "topic_records")), path,
                         os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return read_batches(spark, path).select("topic", "partition", "offset", "key", "value", "timestamp", "timestampType")


def count_per_minute(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the per-minute stream over the record files at ``source`` until caught up; return all windows."""
    S.records_per_minute(stream_records(spark, source, max_files_per_trigger=max_files_per_trigger), out_dir, checkpoint).awaitTermination()
    return S.read_minutes(spark, out_dir)


def records_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic and count records per topic and minute of create time (see ``count_per_minute``)."""
    out = run_dir(spark, "per_minute")
    return count_per_minute(spark, table_path(tables_dir, "topic_records"), out, os.path.join(out, "checkpoint"))


def item_topic_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the catalog-items topic into a typed item table; unreadable records to quarantine."""
    out = run_dir(spark, "item_topic")
    table, quarantine = os.path.join(out, "items"), os.path.join(out, "quarantine")
    q = S.land_item_topic(stream_records(spark, table_path(tables_dir, "topic_records")), table, quarantine,
                          os.path.join(out, "checkpoint"))
    q.awaitTermination()
    if path_exists(spark, table):  # else nothing readable arrived
        return spark.read.parquet(table).select(*S.ITEM_TOPIC_COLUMNS)
    return spark.createDataFrame([], S.type_item_records(_records(spark, tables_dir).limit(0)).select(*S.ITEM_TOPIC_COLUMNS).schema)


def stream_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep item counts, units, revenue and engagement per category while item messages arrive; return the totals after all of them."""
    out = run_dir(spark, "category_totals")
    totals, quarantine, checkpoint = (os.path.join(out, x) for x in ("totals", "quarantine", "checkpoint"))
    source = stream_records(spark, table_path(tables_dir, "topic_records"))
    for query in category_totals(source, totals, quarantine, checkpoint):
        query.awaitTermination()
    return read_category_totals(spark, totals)
