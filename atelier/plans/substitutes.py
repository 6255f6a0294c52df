"""Other dresses for brides whose own won't be clean in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.plans.catalog import dress_bookings
from atelier.plans.common import brides_with_event, distinct_rentals

ANY = "any"


def clashing_rentals(rentals: DataFrame, brides: DataFrame, today: dt.date, buffer_days: int = 15) -> DataFrame:
    """Upcoming rentals, not yet collected, of a dress that another bride's wedding still blocks.

    The other wedding is less than ``buffer_days`` earlier, or on the same day with
    a lower rental id. Bookings are summed up per dress and day first, so a much
    rented dress is searched by day and not by pairs of its rentals.
    """
    since = F.lit(today - dt.timedelta(days=buffer_days - 1))
    booked = distinct_rentals(rentals.select("rental_id", "bride_id", "dress_id", "taken_on")).join(
        brides_with_event(brides).where(F.col("event_date") >= since), "bride_id"
    )
    day = ["dress_id", "event_date"]
    firsts = booked.groupBy(*day, "bride_id").agg(F.min("rental_id").alias("first"))
    by_day = firsts.groupBy(*day).agg(F.min("bride_id").alias("low"), F.max("bride_id").alias("high"), F.min_by("bride_id", "first").alias("first_bride"))
    before = Window.partitionBy("dress_id").orderBy(F.unix_date("event_date")).rangeBetween(1 - buffer_days, -1)
    by_day = by_day.select(*day, "first_bride", F.min("low").over(before).alias("low"), F.max("high").over(before).alias("high"))
    # The first booking of the day by anybody but the bride who booked first.
    second = firsts.join(by_day.select(*day, "first_bride"), day).where("bride_id <> first_bride").groupBy(*day).agg(F.min("first").alias("second"))
    same_day = (F.col("bride_id") != F.col("first_bride")) | (F.col("second") < F.col("rental_id"))
    clash = (F.col("low") != F.col("bride_id")) | (F.col("high") != F.col("bride_id")) | same_day
    return (
        booked.where(F.col("taken_on").isNull() & (F.col("event_date") >= F.lit(today)))
        .join(by_day, day)
        .join(second, day, "left")
        .where(clash)
        .select("rental_id", "bride_id", *day)
    )


def free_choices(dresses: DataFrame, bookings: DataFrame, buffer_days: int = 15, max_uses: int = 3) -> DataFrame:
    """The newest dress to offer per category and price, from each day on which that changes.

    ``category`` is also ``any``. Of the dresses of one price only those stay that
    are newer than all that are free earlier, which leaves few rows per price. A
    dress without bookings is free from the beginning: ``free_from`` is NULL.
    """
    retired = F.coalesce((F.col("known") > 0) & (F.col("uses") > max_uses), F.lit(False))
    newest = F.struct(F.coalesce(F.unix_date("arrived_on"), F.lit(-(2**31))).alias("arrived"), (-F.col("dress_id")).alias("minus_id"))
    category = F.explode(F.array_compact(F.array(F.col("category_id").cast("string"), F.lit(ANY))))
    best = (
        dresses.where(F.col("dress_price").isNotNull())
        .join(bookings, "dress_id", "left")
        .where(~retired)
        .select(category.alias("category"), F.col("dress_price").alias("offered_price"), F.date_add("last_event", buffer_days).alias("free_from"), newest.alias("newest"))
        .groupBy("category", "offered_price", "free_from")
        .agg(F.max("newest").alias("newest"))
    )
    earlier = Window.partitionBy("category", "offered_price").orderBy(F.col("free_from").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return best.withColumn("_earlier", F.max("newest").over(earlier)).where(F.col("_earlier").isNull() | (F.col("newest") > F.col("_earlier"))).drop("_earlier")


def substitute_dresses(
    rentals: DataFrame, brides: DataFrame, dresses: DataFrame, today: dt.date, band: int = 1000, buffer_days: int = 15, max_uses: int = 3
) -> DataFrame:
    """Each clashing rental with the newest free dress of its category within ``band`` of its price.

    ``substitute_id`` is NULL when no dress is free, or the booked one has no price
    or isn't in the catalog. Nothing is reserved, so two brides may be offered one dress.
    """
    width = max(band, 1)
    wanted = dresses.select("dress_id", F.coalesce(F.col("category_id").cast("string"), F.lit(ANY)).alias("category"), F.col("dress_price").alias("price"))
    clashes = clashing_rentals(rentals, brides, today, buffer_days).join(wanted, "dress_id", "left")
    request = ["category", "price", "event_date"]
    step = F.floor(F.col("price") / width)
    asked = clashes.select(*request).where(F.col("price").isNotNull()).distinct().withColumn("step", F.explode(F.sequence(step - 1, step + 1)))
    choices = free_choices(dresses, dress_bookings(rentals, brides), buffer_days, max_uses).withColumn("step", F.floor(F.col("offered_price") / width))
    near = F.col("offered_price").between(F.col("price") - band, F.col("price") + band)
    offers = (
        asked.join(choices, ["category", "step"])
        .where(near & (F.col("free_from").isNull() | (F.col("free_from") <= F.col("event_date"))))
        .groupBy(*request)
        .agg((-F.max("newest")["minus_id"]).alias("substitute_id"))
    )
    return clashes.join(offers, request, "left").select("rental_id", "bride_id", "dress_id", "event_date", "substitute_id")


# DuckDB statement computing the same result for the snapshot run (today 2026-06-16, price band 1000).
SUBSTITUTE_DRESSES_SQL = """
WITH booked AS (
  SELECT DISTINCT r.rental_id, r.bride_id, r.dress_id, r.taken_on, b.event_date
  FROM rentals r JOIN brides b ON r.bride_id = b.bride_id WHERE b.event_date IS NOT NULL
), clashes AS (
  SELECT * FROM booked c WHERE taken_on IS NULL AND event_date >= DATE '2026-06-16' AND EXISTS (
    SELECT 1 FROM booked o WHERE o.dress_id = c.dress_id AND o.bride_id <> c.bride_id
      AND (o.event_date BETWEEN c.event_date - 14 AND c.event_date - 1 OR (o.event_date = c.event_date AND o.rental_id < c.rental_id)))
), free AS (
  SELECT d.*, (SELECT max(event_date) FROM booked o WHERE o.dress_id = d.dress_id) AS last_event FROM dresses d
  WHERE d.dress_id NOT IN (SELECT r.dress_id FROM rentals r WHERE r.dress_id IS NOT NULL GROUP BY r.dress_id
    HAVING count(DISTINCT r.rental_id) > 3 AND bool_or(r.bride_id IN (SELECT bride_id FROM brides)))
), offers AS (
  SELECT c.rental_id, f.dress_id, row_number() OVER (PARTITION BY c.rental_id ORDER BY f.arrived_on DESC NULLS LAST, f.dress_id) AS place
  FROM clashes c JOIN dresses d ON d.dress_id = c.dress_id
  JOIN free f ON f.dress_price BETWEEN d.dress_price - 1000 AND d.dress_price + 1000
    AND (d.category_id IS NULL OR f.category_id = d.category_id) AND (f.last_event IS NULL OR f.last_event + 15 <= c.event_date)
)
SELECT c.rental_id, c.bride_id, c.dress_id, c.event_date, o.dress_id AS substitute_id
FROM clashes c LEFT JOIN offers o ON o.rental_id = c.rental_id AND o.place = 1
"""
