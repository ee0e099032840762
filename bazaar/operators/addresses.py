"""Places of network addresses, by the narrowest known network around each."""

from __future__ import annotations

import ipaddress
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PREFIX = re.compile(r"([0-9A-Fa-f:.]+)/([0-9]{1,9})")
#: Tasks that share the addresses of one wide network.
SALTS = 16


def _parse(key: str | None) -> tuple[str | None, str | None, int | None]:
    found = _PREFIX.fullmatch(key or "")
    try:
        ip = ipaddress.ip_address(found[1]) if found else None
    except ValueError:
        ip = None
    if ip is None or int(found[2]) > ip.max_prefixlen:
        return None, None, None
    return ip.packed.hex(), format(int(ip), f"0{ip.max_prefixlen}b"), int(found[2])


def with_network(rows: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is an IPv4 or IPv6 prefix, with address (hexadecimal), bits (text of 0 and 1) and prefix_len."""

    @F.pandas_udf("address string, bits string, prefix_len int")
    def parse(keys: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([_parse(k) for k in keys], columns=["address", "bits", "prefix_len"], dtype=object)
        return found.astype({"prefix_len": "Int32"})

    return rows.withColumn("_network", parse(F.trim("key"))).select(*rows.columns, "_network.*").where("address IS NOT NULL")


def place_networks(pairs: DataFrame) -> DataFrame:
    """(width, prefix_len, prefix, place): the place that most lines give each network; ties to the smallest.

    ``width`` is the length of the family's addresses in bits.  Keys that differ
    in notation or beyond their prefix are one network.
    """
    lines = with_network(pairs.groupBy("key", "val").agg(F.count("*").alias("n")))
    network = [F.length("bits").alias("width"), "prefix_len", F.expr("substring(bits, 1, prefix_len)").alias("prefix")]
    votes = lines.groupBy(*network, "val").agg(F.sum("n").alias("n"))
    return votes.groupBy("width", "prefix_len", "prefix").agg(F.min(F.struct(-F.col("n"), "val")).alias("most")).select("width", "prefix_len", "prefix", F.col("most.val").alias("place"))


def locate(addresses: DataFrame, networks: DataFrame) -> DataFrame:
    """(address, prefix_len, place) of the narrowest of ``networks`` around each of the distinct ``addresses`` (address, bits).

    An address is looked up once for every prefix length in use (162 at most).
    Networks that can hold over 65,536 addresses are spread over ``SALTS`` keys,
    so that one around most of the addresses isn't left to one task.
    """
    wide = F.col("width") - F.col("prefix_len") > 16
    lengths = networks.select("width", "prefix_len").distinct()
    at = addresses.withColumn("width", F.length("bits")).join(F.broadcast(lengths), "width", "left")
    at = at.withColumn("prefix", F.expr("substring(bits, 1, prefix_len)")).drop("bits")
    at = at.withColumn("salt", F.when(wide, F.pmod(F.xxhash64("address"), F.lit(SALTS))).otherwise(0).cast("int"))
    spread = networks.withColumn("salt", F.explode(F.when(wide, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))))
    found = at.join(spread, ["width", "prefix_len", "prefix", "salt"], "left")
    narrowest = F.max(F.when(F.col("place").isNotNull(), F.struct("prefix_len", "place"))).alias("n")
    return found.groupBy("address").agg(narrowest).select("address", "n.prefix_len", "n.place")
