"""Connected components of links that no single task could hold.

Alternates two steps until nothing changes: link the larger neighbours of every
node to the smallest one, then the smaller ones.  Long chains shorten by about
half each time, and a node with very many links only needs their minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.tables import stored


def _larger_to_least(links: DataFrame) -> DataFrame:
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionAll(least.select("a", F.col("least").alias("b"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every linked node that isn't a root.

    ``links`` has the columns ``a`` and ``b``; loops and repeats are allowed.
    """
    size = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))]
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, after = None, now.agg(*size).first()
    while before != after:
        now = stored(_smaller_to_least(_larger_to_least(now)), "links")
        before, after = after, now.agg(*size).first()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
