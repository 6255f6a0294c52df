"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _point_larger(links: DataFrame) -> DataFrame:
    """Every node hands the smallest id around it to its larger neighbours."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _point_smaller(links: DataFrame) -> DataFrame:
    """Every node hands the smallest id below it to itself and to its smaller neighbours."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    handed = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return handed.union(least.toDF("a", "b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; a component is named by its smallest id.

    Each pass is two joins and two partial aggregations over the links, and the
    number of passes grows with the logarithm of the longest chain. Links of an
    id with itself are ignored, and an id that has no others is not returned.
    """

    def settled(table: DataFrame) -> DataFrame:
        return table.where("a <> b").distinct().checkpoint()

    def mark(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = settled(links.select("a", "b"))
    before, now = None, mark(links)
    while now != before:
        links = settled(_point_smaller(_point_larger(links)))
        before, now = now, mark(links)
    members = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
    return members.union(members.select("component", "component").distinct())
