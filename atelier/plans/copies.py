"""How many copies of each dress its weddings need."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.operators.sequencing import sequence_within
from atelier.plans.common import brides_with_event, distinct_rentals


def dress_copies_needed(rentals: DataFrame, brides: DataFrame, buffer_days: int = 15) -> DataFrame:
    """Spread every dress's rentals over as few copies as keep ``buffer_days`` between two weddings.

    Returns ``rental_id, dress_id, event_date, copy, copies``. Any ``buffer_days``
    in a row hold at most ``copies`` weddings of the dress, so dealing the rentals
    to the copies in turn, by date, leaves each copy enough time between two.
    Weddings are counted per day first, so a much rented dress is searched by day.
    """
    kept = distinct_rentals(rentals.select("rental_id", "bride_id", "dress_id")).join(brides_with_event(brides), "bride_id").select("rental_id", "dress_id", "event_date")
    within = Window.partitionBy("dress_id").orderBy(F.unix_date("event_date")).rangeBetween(1 - buffer_days, 0)
    days = kept.groupBy("dress_id", "event_date").agg(F.count(F.lit(1)).alias("n"))
    copies = days.withColumn("n", F.sum("n").over(within)).groupBy("dress_id").agg(F.max("n").cast("int").alias("copies"))
    numbered = sequence_within(kept, ["dress_id"], ["event_date"], "rental_id", name="_turn")
    copy = ((F.col("_turn") - 1) % F.col("copies") + 1).cast("int")
    return numbered.join(copies, "dress_id").select("rental_id", "dress_id", "event_date", copy.alias("copy"), "copies")


# DuckDB statement for the number of copies alone: which copy serves a rental is left open.
COPIES_SQL = """
WITH kept AS (
  SELECT DISTINCT r.rental_id, r.dress_id, b.event_date FROM rentals r JOIN brides b ON b.bride_id = r.bride_id WHERE b.event_date IS NOT NULL
), near AS (
  SELECT a.rental_id, a.dress_id, count(*) AS n FROM kept a
  JOIN kept b ON b.dress_id = a.dress_id AND b.event_date BETWEEN a.event_date - 14 AND a.event_date GROUP BY ALL
)
SELECT k.rental_id, k.dress_id, k.event_date, CAST((SELECT max(n) FROM near n WHERE n.dress_id = k.dress_id) AS INTEGER) AS copies FROM kept k
"""
