"""As-of joins: for a moment, the latest state known by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.time import utc_day


def latest_before(states: DataFrame, moments: DataFrame, keys: list[str], at: str) -> DataFrame:
    """(keys, ``at``, valid) for every different moment: ``valid`` is the row of ``states`` with the latest ``at`` that isn't later, or null.

    ``states`` has one row per key and time.  Time is cut into days: within
    each, states and moments are read in order; the last state of earlier days
    comes from a second pass over one row per day.  So a key with very many
    states or moments is sorted by as many tasks as it has days.
    """
    state = F.struct(at, *[c for c in states.columns if c not in (*keys, at)])
    known = states.select(*keys, at, state.alias("state"), F.lit(0).alias("asked"))
    asked = moments.select(*keys, at, F.lit(None).cast(known.schema["state"].dataType).alias("state"), F.lit(1).alias("asked")).distinct()
    events = known.unionByName(asked).withColumn("day", utc_day(F.col(at)))

    in_day = Window.partitionBy(*keys, "day").orderBy(at, "asked")
    today = events.withColumn("today", F.last("state", ignorenulls=True).over(in_day)).where("asked = 1")
    days = events.groupBy(*keys, "day").agg(F.max_by("state", F.when(F.col("asked") == 0, F.col(at))).alias("state"))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, "day", F.last("state", ignorenulls=True).over(earlier).alias("before"))
    return today.join(days, [*keys, "day"]).select(*keys, at, F.coalesce("today", "before").alias("valid"))
