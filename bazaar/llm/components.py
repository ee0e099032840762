"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); ``component`` is the smallest id reachable.

    Every round points each id at the smallest id it knows, hands its other
    links on to their smaller ends, and follows each pointer one step further.
    Ids only fall, so it ends when a round changes nothing, after about as many
    rounds as the longest chain has binary digits.  Rows are grouped by the
    larger end of a link, so an id that thousands of others point at is no
    hot key; each round is written to shared storage.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        links = stored(links, "components")
        now = links.agg(F.count("*"), *(F.bit_xor(F.xxhash64("a", "b", F.lit(i))) for i in (0, 1))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        state = now
        least = links.groupBy("a").agg(F.min("b").alias("b"))
        above = least.select(F.col("a").alias("b"), F.col("b").alias("up"))
        jumped = least.join(above, "b", "left").select("a", F.coalesce("up", "b").alias("b"))
        others = links.join(least.withColumnRenamed("b", "up"), "a").where("b != up").select(F.col("b").alias("a"), F.col("up").alias("b"))
        links = jumped.union(others).distinct()
