"""Moving booked pickups to earlier slots that others gave up."""

from __future__ import annotations

import datetime as dt
import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions.rules import PICKUP
from atelier.plans.booking import SLOT_KEY, pickup_targets


def _moved_up(slots: Iterator[tuple]) -> Iterator[tuple]:
    """``(bride, from, to)`` for one studio's ``(time, day, free, target, bride)`` in order of time.

    Pickups queue up by target date as soon as a slot's day reaches it, and drop out once
    the walk has passed their own slot.
    """
    slots = list(slots)
    coming = sorted((target, bride, time) for time, _, free, target, bride in slots if not free)
    given_up, waiting, following = set(), [], 0
    for time, day, free, _, _ in slots:
        while following < len(coming) and coming[following][0] <= day:
            heapq.heappush(waiting, coming[following])
            following += 1
        if not free and time not in given_up:
            continue
        while waiting and waiting[0][2] <= time:
            heapq.heappop(waiting)
        if waiting:
            _, bride, old = heapq.heappop(waiting)
            given_up.add(old)
            yield bride, old, time


def move_up_pickups(appointments: DataFrame, brides: DataFrame, today: dt.date, lead_days: int = 7) -> DataFrame:
    """Fill free slots from ``today`` with later pickups, and the slots these leave in turn.

    Each slot, in order of time, goes to the later pickup of its studio with the earliest
    target date that isn't after the slot's day; ties go to the lowest bride id, then the
    earliest pickup. Each choice depends on the one before, so a studio is walked in one
    go. Its size is that of a calendar: at most 15 slots a day, however many brides there are.
    """
    targets = pickup_targets(brides, lead_days).where(F.col("target_date").isNotNull()).select("bride_id", "target_date")
    ahead = appointments.where(F.col("turn_date") >= F.lit(today)).select(*SLOT_KEY, "bride_id", "turn_type")
    free = ahead.where(F.col("bride_id").isNull()).withColumn("target_date", F.lit(None).cast("date"))
    pickups = ahead.where(F.col("turn_type") == PICKUP).join(targets, "bride_id")
    known = lambda c: F.coalesce(c, F.lit(0))  # a null would turn the ids of the whole column into floats
    calendar = free.unionByName(pickups).select(
        "studio_id",
        F.unix_date("turn_date").alias("day"),
        "turn_minute",
        F.col("bride_id").isNull().alias("free"),
        known(F.unix_date("target_date")).alias("target"),
        known(F.col("bride_id")).alias("bride_id"),
    )

    def walk(studio: pd.DataFrame) -> pd.DataFrame:
        studio = studio.sort_values(["day", "turn_minute"])
        times = zip(studio["day"], studio["turn_minute"])
        moves = _moved_up(zip(times, studio["day"], studio["free"], studio["target"], studio["bride_id"]))
        rows = [(studio["studio_id"].iloc[0], bride, *old, *new) for bride, old, new in moves]
        return pd.DataFrame(rows, columns=["studio_id", "bride_id", "from_day", "from_minute", "to_day", "to_minute"])

    found = calendar.groupBy("studio_id").applyInPandas(walk, "studio_id long, bride_id long, from_day int, from_minute int, to_day int, to_minute int")
    date = F.date_from_unix_date
    return found.select("studio_id", "bride_id", date("from_day").alias("from_date"), "from_minute", date("to_day").alias("to_date"), "to_minute")


def calendar_after_moves(appointments: DataFrame, moves: DataFrame) -> DataFrame:
    """``appointments`` with every moved pickup in its new slot; a slot that was left and not taken again is free."""
    key = lambda side: [F.col(f"{side}_date").alias("turn_date"), F.col(f"{side}_minute").alias("turn_minute")]
    left = moves.select("studio_id", *key("from"), F.lit(None).cast("long").alias("_bride"))
    taken = moves.select("studio_id", *key("to"), F.col("bride_id").alias("_bride"))
    now = left.unionByName(taken).groupBy(*SLOT_KEY).agg(F.max("_bride").alias("_bride"), F.lit(True).alias("_changed"))
    held = {"bride_id": F.col("_bride"), "turn_type": F.when(F.col("_bride").isNotNull(), F.lit(PICKUP))}
    columns = [F.when(F.col("_changed"), held[c]).otherwise(F.col(c)).alias(c) if c in held else F.col(c) for c in appointments.columns]
    return appointments.join(now, SLOT_KEY, "left").select(*columns)
