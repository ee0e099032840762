"""Cutting lines out of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_lines(df: DataFrame, cuts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with the lines in ``cuts`` (key, first, n) removed from ``text``; ranges of one text may overlap, but none may end before one that starts earlier.

    Texts without cuts, null ones included, stay as they are; one that loses
    all its lines becomes empty.
    """
    cuts = cuts.groupBy(F.col(key).alias("_key")).agg(F.array_sort(F.collect_set(F.struct("first", "n"))).alias("_cuts"))
    joined = df.join(cuts, df[key] == cuts["_key"], "left").withColumn("_lines", F.when(F.col("_cuts").isNotNull(), F.split(F.col(text), "\n", -1)))
    # What stays lies between the end of one cut and the start of the next.
    ends = F.concat(F.array(F.lit(0)), F.transform("_cuts", lambda c: c["first"] + c["n"]))
    starts = F.concat(F.transform("_cuts", lambda c: c["first"]), F.array(F.size("_lines")))
    rest = F.flatten(F.zip_with(ends, starts, lambda a, b: F.slice("_lines", a + 1, F.greatest(b - a, F.lit(0)))))
    left = F.when(F.col("_cuts").isNull(), F.col(text)).otherwise(F.array_join(rest, "\n"))
    return joined.withColumn(text, left).select(*(F.col(f"`{c}`") for c in df.columns))
