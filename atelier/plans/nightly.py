"""Each studio's figures after the nightly run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions.rules import PICKUP
from atelier.plans.movements import OVERDUE_RETURN

FIGURES = {"booked": "pickups_booked", PICKUP: "pickups_today", OVERDUE_RETURN: "overdue", "assigned": "fixes_assigned", "rejected": "fixes_rejected"}


def studio_figures(
    brides: DataFrame, appointments: DataFrame, calendar: DataFrame, booked: DataFrame, movements: DataFrame, assigned: DataFrame, rejected: DataFrame
) -> DataFrame:
    """One row per studio of ``brides`` or ``appointments``: what the run did for its brides, and its last calendar day.

    ``booked``, ``movements`` (with their ``action``), ``assigned`` and ``rejected``
    name a ``bride_id`` per row; rows of unknown brides count for no studio.
    """
    done = movements.select("bride_id", "action")
    for kind, rows in (
        ("booked", booked.where(F.col("turn_date").isNotNull())),
        ("assigned", assigned.where(F.col("seamstress_id").isNotNull())),
        ("rejected", rejected),
    ):
        done = done.unionByName(rows.select("bride_id", F.lit(kind).alias("action")))
    per_bride = done.where(F.col("bride_id").isNotNull()).groupBy("bride_id").agg(*[F.count_if(F.col("action") == kind).alias(name) for kind, name in FIGURES.items()])
    per_studio = per_bride.join(brides.select("bride_id", "studio_id"), "bride_id").groupBy("studio_id").agg(*[F.sum(name).alias(name) for name in FIGURES.values()])
    studios = brides.select("studio_id").unionByName(appointments.select("studio_id")).distinct()
    ends = calendar.groupBy("studio_id").agg(F.max("turn_date").alias("calendar_end"))
    return (
        studios.join(ends, "studio_id", "left")
        .join(per_studio, "studio_id", "left")
        .fillna(0, list(FIGURES.values()))
        .select("studio_id", "pickups_booked", "calendar_end", "pickups_today", "overdue", "fixes_assigned", "fixes_rejected")
    )
