"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldveil.llm.frames import stored


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def component_labels(links: DataFrame) -> DataFrame:
    """(id, label) for every id in `links` (high, low): the smallest id that it is connected to, itself included.

    Links are rewritten until each id hangs directly from the smallest of its
    component: every id first passes the smallest id it knows on to its larger
    neighbours, then links itself and its smaller neighbours to that smallest
    one.  The number of passes grows with the logarithm of the longest chain,
    and no id's links are gathered in one place.
    """
    links = stored(links.where("high != low").select(
        F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct(), "links")
    seen = _checksum(links)
    while True:
        both = links.select(F.col("high").alias("id"), F.col("low").alias("near")).unionByName(
            links.select(F.col("low").alias("id"), F.col("high").alias("near")))
        least = both.groupBy("id").agg(F.min("near").alias("least"))
        least = least.select("id", F.least("id", "least").alias("least"))
        links = both.where("near > id").join(least, "id").select(F.col("near").alias("high"), F.col("least").alias("low"))
        links = links.distinct()
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        links = stored(links.join(least, "high").select(F.explode(F.array(
            F.struct(F.col("high"), F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low"))
        )).alias("link")).select("link.*").where("high != low").distinct(), "links")
        now = _checksum(links)
        if now == seen:
            break
        seen = now
    lowest = links.select(F.col("low").alias("id"), F.col("low").alias("label")).distinct()
    return links.select(F.col("high").alias("id"), F.col("low").alias("label")).unionByName(lowest)
