"""Finds similarly named products and the cheapest offer among them.

Names are compared as sets of words.  Two sets of similarity ``s`` share one of
their rarest words, if enough of these are looked at: of ``n`` words all but
``ceil(s * n)``, and one more.  So only these words are join keys, and common ones
such as "new" hardly ever are.  Equal names of a category are one set, which
carries its cheapest offers of two shops: whoever asks, one of them is another
shop's.  That is all a comparison needs, however many items share a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.text import tokens
from bazaar.plans.workspace import saved


def _cheapest_of_two_shops(offers: DataFrame, key: str) -> DataFrame:
    """(key, offers): of the ``offer`` structs of each key the cheapest, and the cheapest of another shop."""
    per_shop = offers.groupBy(key, "offer.shopid").agg(F.min("offer").alias("offer"))
    place = F.row_number().over(Window.partitionBy(key).orderBy("offer"))
    return per_shop.withColumn("place", place).where("place <= 2").groupBy(key).agg(F.array_sort(F.collect_list("offer")).alias("offers"))


def _rarest_words(names: DataFrame, least: float) -> DataFrame:
    """``names`` with their words ordered by how many names of the category have them, and with the ``keys`` to look up."""
    words = names.select("id", "topic", F.explode("words").alias("word"))
    common = words.groupBy("topic", "word").agg(F.count("*").alias("n"))
    ordered = words.join(common, ["topic", "word"]).groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("held"))
    ordered = names.drop("words").join(ordered, "id").withColumn("words", F.col("held.word")).drop("held")
    n = F.size("words")
    return ordered.withColumn("keys", F.slice("words", F.lit(1), n - F.ceil(n * least - 1e-9).cast("int") + 1))


def cheaper_offers(items: DataFrame, least: float = 0.5) -> DataFrame:
    """Per (topic, itemid, shopid) the cheapest offer of another shop with a similar name and a lower price.

    ``items`` has topic, itemid, shopid, name and price.  ``least`` is the
    similarity from which names count: words in both over words in either.
    Items without a word or a price have no offers and are none.
    """
    words = F.array_sort(F.array_distinct(tokens(F.col("name"), normalize=True)))
    items = items.where("price is not null").select("topic", "itemid", "shopid", "price", words.alias("words")).where(F.size("words") > 0)
    items = saved(items.withColumn("id", F.md5(F.concat_ws(" ", F.col("topic"), F.array_join("words", " ")))), "named-items")

    sets = items.groupBy("id").agg(F.first("topic").alias("topic"), F.first("words").alias("words"), F.max("price").alias("dearest"))
    own = _cheapest_of_two_shops(items.select("id", F.struct("price", "itemid", "shopid").alias("offer")), "id")
    sets = saved(_rarest_words(sets, least).join(own, "id"), "name-sets")

    asks = sets.select("id", "topic", "words", "dearest", F.explode("keys").alias("key"))
    gives = sets.select(F.col("topic").alias("t"), F.col("words").alias("others"), "offers", F.explode("keys").alias("k"))
    n, m = F.size("words"), F.size("others")
    possible = (n >= least * m - 1e-9) & (m >= least * n - 1e-9) & (F.col("offers")[0]["price"] < F.col("dearest"))
    pairs = asks.join(gives, (F.col("topic") == F.col("t")) & (F.col("key") == F.col("k")) & possible)
    pairs = pairs.withColumn("both", F.array_intersect("words", "others"))
    # Both sets order words alike, so exactly one of the keys that brought two sets together is their first common word.
    pairs = pairs.where(F.col("both")[0] == F.col("key")).withColumn("similarity", F.size("both") / (n + m - F.size("both"))).where(F.col("similarity") >= least)
    found = pairs.select("id", "similarity", F.explode("offers").alias("o"))
    best = _cheapest_of_two_shops(found.select("id", F.struct("o.price", "o.itemid", "o.shopid", "similarity").alias("offer")), "id")

    offer = F.filter("offers", lambda o: o["shopid"] != F.col("shopid"))
    offered = items.join(best, "id").withColumn("offer", F.get(offer, F.lit(0))).where(F.col("offer.price") < F.col("price"))
    return offered.select(
        "topic", "itemid", "shopid", "price", F.col("offer.itemid").alias("offer_itemid"), F.col("offer.shopid").alias("offer_shopid"),
        F.col("offer.price").alias("offer_price"), "offer.similarity",
    )
