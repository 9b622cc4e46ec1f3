"""Pairs of texts that differ by a letter or two, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SHORT = 5


def _rare_grams(texts: DataFrame) -> DataFrame:
    """The five rarest pairs of neighbouring letters of each text.

    An edit changes two of a text's pairs at most, and two edits four. Taken in one order for all texts,
    the first five of two texts within two edits of each other therefore share one, if either has more
    than four. A pair that a text repeats counts each time.
    """
    grams = F.expr("transform(sequence(1, length(text) + 1), i -> substring(concat('\\u0001', text, '\\u0002'), i, 2))")
    counted = texts.select("text", F.explode(grams).alias("gram")).groupBy("text", "gram").agg(F.count(F.lit(1)).alias("times"))
    grams = counted.select("text", "gram", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("nth"))
    grams = grams.select("text", F.struct("gram", "nth").alias("sign"))
    rarity = grams.groupBy("sign").agg(F.count(F.lit(1)).alias("held"))
    order = F.row_number().over(Window.partitionBy("text").orderBy("held", "sign"))
    return grams.join(rarity, "sign").withColumn("order", order).where("order <= 5").select("text", "sign.gram", "sign.nth")


def _shortened(texts: DataFrame) -> DataFrame:
    """Each text with up to two letters left out; texts within two edits share one such remainder."""

    def without_one(name: str) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))

    rest = texts.withColumn("rest", F.col("text"))
    for _ in range(2):
        rest = rest.select("text", F.explode(F.array_union(F.array("rest"), without_one("rest"))).alias("rest")).distinct()
    return rest.select("text", F.col("rest").alias("gram"), F.lit(0).cast("long").alias("nth"))


def similar_texts(texts: DataFrame) -> DataFrame:
    """``a``, ``b`` (``a`` < ``b``) and ``distance`` of all pairs of texts that one or two edits turn into each other.

    ``texts`` has distinct values of ``text``. An edit adds, leaves out or replaces one code point. Texts of up to
    five letters meet by what is left of them without two letters, longer ones by their rarest pairs of letters.
    """
    signs = _shortened(texts.where(F.length("text") <= _SHORT)).union(_rare_grams(texts.where(F.length("text") >= _SHORT - 1)))
    a, b = (signs.select(F.col("text").alias(side), "gram", "nth") for side in "ab")
    pairs = a.join(b, ["gram", "nth"]).where((F.col("a") < F.col("b")) & (F.abs(F.length("a") - F.length("b")) <= 2))
    pairs = pairs.select("a", "b").distinct().withColumn("distance", F.levenshtein("a", "b", 2))
    return pairs.where("distance > 0")
