"""How far each upcoming wedding is prepared."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions.rules import PICKUP
from atelier.plans.common import distinct_rentals


def wedding_readiness(
    brides: DataFrame,
    rentals: DataFrame,
    alterations: DataFrame,
    completions: DataFrame,
    appointments: DataFrame,
    today: dt.date,
) -> DataFrame:
    """For every bride who marries on or after ``today``: what is done and what is missing.

    Returns the bride's distinct ``rentals``, those ``unpaid``, the unfinished
    alterations (``open_fixes``), the earliest pickup (``pickup_on``) and whether
    the bride is ``ready``: with a dress, everything paid, no alteration open and a
    pickup no later than the wedding day.
    """
    upcoming = brides.where(F.col("event_date") >= F.lit(today)).select("bride_id", "studio_id", "event_date")
    booked = (
        distinct_rentals(rentals.where(F.col("bride_id").isNotNull()).select("rental_id", "bride_id", "paid"))
        .groupBy("bride_id")
        .agg(
            F.count(F.lit(1)).alias("rentals"),
            F.count(F.when(~F.coalesce("paid", F.lit(False)), 1)).alias("unpaid"),
        )
    )
    fixes = (
        alterations.where(F.col("bride_id").isNotNull())
        .select("fix_id", "bride_id")
        .join(completions.select("fix_id"), "fix_id", "left_anti")
        .groupBy("bride_id")
        .agg(F.count(F.lit(1)).alias("open_fixes"))
    )
    pickups = (
        appointments.where((F.col("turn_type") == PICKUP) & F.col("bride_id").isNotNull())
        .groupBy("bride_id")
        .agg(F.min("turn_date").alias("pickup_on"))
    )
    in_time = F.coalesce(F.col("pickup_on") <= F.col("event_date"), F.lit(False))
    ready = (F.col("rentals") > 0) & (F.col("unpaid") == 0) & (F.col("open_fixes") == 0) & in_time
    return (
        upcoming.join(booked, "bride_id", "left")
        .join(fixes, "bride_id", "left")
        .join(pickups, "bride_id", "left")
        .fillna(0, ["rentals", "unpaid", "open_fixes"])
        .select("bride_id", "studio_id", "event_date", "rentals", "unpaid", "open_fixes", "pickup_on", ready.alias("ready"))
    )


# DuckDB statement computing the same result for the snapshot run (today 2026-06-16).
WEDDING_READINESS_SQL = """
WITH counts AS (
  SELECT b.bride_id, b.studio_id, b.event_date,
    (SELECT count(DISTINCT rental_id) FROM rentals r WHERE r.bride_id = b.bride_id) AS rentals,
    (SELECT count(DISTINCT rental_id) FROM rentals r WHERE r.bride_id = b.bride_id AND paid IS NOT TRUE) AS unpaid,
    (SELECT count(*) FROM alterations a WHERE a.bride_id = b.bride_id
       AND a.fix_id NOT IN (SELECT fix_id FROM alteration_completions)) AS open_fixes,
    (SELECT min(turn_date) FROM appointments t WHERE t.bride_id = b.bride_id AND turn_type = 'Pickup') AS pickup_on
  FROM brides b WHERE b.event_date >= DATE '2026-06-16'
)
SELECT *, rentals > 0 AND unpaid = 0 AND open_fixes = 0 AND coalesce(pickup_on <= event_date, false) AS ready FROM counts
"""
