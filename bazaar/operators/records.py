"""Reports over captured topic records: late create times and distinct-count estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.time import utc_day

RECORD_ID = ["topic", "partition", "offset"]


def unique_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); the copies captured twice are identical."""
    return records.dropDuplicates(RECORD_ID)


def late_records(records: DataFrame, threshold_seconds: float = 60.0, block: int = 1 << 16) -> DataFrame:
    """Records whose create time lags the greatest earlier create time of their partition.

    ``prior_max`` is a running maximum over offsets.  A plain window per
    (topic, partition) would sort a whole topic partition in one task, so
    offsets are cut into blocks of ``block`` consecutive offsets: a running
    maximum inside each block, plus the maximum of all earlier blocks, which
    is a running maximum over one row per block.  Every window is bounded by
    the block size or the block count, never by the partition size.
    """
    recs = unique_records(records).select(*RECORD_ID, "timestamp").withColumn(
        "blk", F.floor(F.col("offset") / F.lit(block))
    )
    key = ["topic", "partition"]
    in_block = Window.partitionBy(*key, "blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    recs = recs.withColumn("max_in_block", F.max("timestamp").over(in_block))
    per_block = recs.groupBy(*key, "blk").agg(F.max("timestamp").alias("block_max"))
    before = Window.partitionBy(*key).orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.withColumn("max_before", F.max("block_max").over(before)).drop("block_max")
    j = recs.join(per_block, [*key, "blk"], "left")
    prior = F.greatest(F.col("max_in_block"), F.col("max_before"))
    lag = (F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))).cast("double") / F.lit(1e6)
    out = j.select(*RECORD_ID, "timestamp", prior.alias("prior_max"), lag.alias("lag_seconds"))
    return out.filter(F.col("lag_seconds") > threshold_seconds)


def distinct_estimates(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per topic: exact record count and HyperLogLog estimates of distinct keys and values (by bytes).

    HLL sketches merge map-side and have a fixed size (2^lg_k registers), so
    any topic is estimated in bounded memory.  With lg_k = 14 the relative
    standard error is about 0.8%; below a few hundred values the sketch is
    in its exact list mode.  The sketch passes over empty byte strings, so
    an empty key or value is counted beside it.
    """
    recs = unique_records(records)
    empty = lambda c: F.max(F.when(F.octet_length(c) == 0, 1).otherwise(0))
    return recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        (F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_k)) + empty("key")).alias("keys_est"),
        (F.hll_sketch_estimate(F.hll_sketch_agg("value", lg_k)) + empty("value")).alias("values_est"),
    )


def per_minute_counts(records: DataFrame) -> DataFrame:
    """Batch form of the per-minute report: topic, window_start, n_records, n_keys, n_null_values.

    Same two-level aggregation as the stream: (topic, minute, key) first,
    then (topic, minute), so a busy minute is never a set of keys in memory.
    """
    recs = unique_records(records).withColumn("w", F.window("timestamp", "1 minute").start)
    per_key = recs.groupBy("topic", "w", "key").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("value").isNull(), 1)).alias("n_null")
    )
    return per_key.groupBy("topic", "w").agg(
        F.sum("n").cast("bigint").alias("n_records"),
        F.count("key").alias("n_keys"),
        F.sum("n_null").cast("bigint").alias("n_null_values"),
    ).select("topic", F.col("w").alias("window_start"), "n_records", "n_keys", "n_null_values")


def pairs_per_day(records: DataFrame, lg_k: int = 16) -> DataFrame:
    """(day, n_records, pairs): per UTC day the record count and a sketch of its distinct (key, value) pairs.

    A theta sketch has a bounded size, half a megabyte with ``lg_k`` = 16, and
    can be united and intersected later, so no range of days needs the records
    again.  Below 2 ** ``lg_k`` pairs it is exact.
    """
    pair = F.xxhash64(F.col("key").isNull(), "key", F.col("value").isNull(), "value")
    recs = unique_records(records).select(utc_day(F.col("timestamp")).alias("day"), pair.alias("pair"))
    return recs.groupBy("day").agg(F.count("*").alias("n_records"), F.theta_sketch_agg("pair", F.lit(lg_k)).alias("pairs"))


def pairs_by_period(per_day: DataFrame, days: int = 7, lg_k: int = 16) -> DataFrame:
    """Per day of ``per_day`` the records and distinct pairs of the ``days`` ending with it, those of the ``days`` before, and the pairs in both."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1)))
    spread = per_day.select("*", ahead.alias("ahead")).withColumn("until", F.date_add("day", F.col("ahead")))
    now, before = F.col("ahead") < days, F.col("ahead") >= days
    periods = spread.groupBy("until").agg(
        F.max(F.col("ahead") == 0).alias("has_records"),
        F.sum(F.when(now, F.col("n_records"))).alias("n_records"),
        F.theta_union_agg(F.when(now, F.col("pairs")), F.lit(lg_k)).alias("now"),
        F.theta_union_agg(F.when(before, F.col("pairs")), F.lit(lg_k)).alias("before"),
    )
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    return periods.where("has_records").select(
        F.col("until").alias("day"), "n_records", size(F.col("now")).alias("pairs_est"), size(F.col("before")).alias("before_est"),
        size(F.theta_intersection("now", "before")).alias("both_est"),
    )
