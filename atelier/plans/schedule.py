"""Planning the open alteration jobs on the seamstresses' working days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.operators.open_days import open_day_number, open_days_before
from atelier.operators.sequencing import sequence_within
from atelier.plans.booking import pickup_targets
from atelier.plans.common import left_join_nullable


def open_jobs(alterations: DataFrame, completions: DataFrame, seamstresses: DataFrame) -> DataFrame:
    """``fix_id, seamstress_id, bride_id`` of unfinished jobs held by a known seamstress."""
    held = alterations.where(F.col("seamstress_id").isNotNull()).select("fix_id", "seamstress_id", "bride_id")
    return held.join(completions.select("fix_id"), "fix_id", "left_anti").join(seamstresses.select("seamstress_id"), "seamstress_id", "left_semi")


def alteration_schedule(jobs: DataFrame, brides: DataFrame, today: dt.date, *, per_day: int = 1, lead_days: int = 7) -> DataFrame:
    """A working day for every job of :func:`open_jobs`, with as few jobs late as possible.

    Seamstresses work Sunday to Thursday and finish ``per_day`` jobs a day. Their
    jobs are taken by due date (the bride's target pickup date), then id, those
    without one last. A job that can't be done in time is ``late``: it gets no day
    and takes no place. Returns ``fix_id, seamstress_id, due_on, work_on, late``.

    The number of places used after job ``i``, when ``room`` places lie before its
    due date, is ``min(used + 1, room)``. Unrolled, this is ``i`` plus the lowest
    ``room - i`` so far, so places follow from running sums and minima over due
    dates, and no seamstress's jobs are walked one by one.
    """
    due = left_join_nullable(jobs, pickup_targets(brides, lead_days).select("bride_id", F.col("target_date").alias("due_on")), "bride_id", "fix_id")
    numbered = sequence_within(due.select("fix_id", "seamstress_id", "due_on"), ["seamstress_id", "due_on"], [], "fix_id", name="_rank")

    start = open_days_before(F.lit(today))
    room = F.greatest(F.lit(0), per_day * (open_days_before(F.date_add("due_on", 1)) - start)).cast("long")
    days = numbered.groupBy("seamstress_id", "due_on").agg(F.count(F.lit(1)).alias("_jobs")).withColumn("_room", F.when(F.col("due_on").isNotNull(), room))
    by_due = Window.partitionBy("seamstress_id").orderBy(F.col("due_on").asc_nulls_last())
    earlier = by_due.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_through", F.sum("_jobs").over(by_due))
    spared = F.least(F.lit(0), F.min(F.col("_room") - F.col("_through")).over(earlier))
    used = F.coalesce(F.sum("_jobs").over(earlier), F.lit(0)) + F.coalesce(spared, F.lit(0))
    days = days.select(F.struct("seamstress_id", "due_on").alias("_day"), "_room", used.alias("_used"))

    placed = numbered.withColumn("_day", F.struct("seamstress_id", "due_on")).join(days, "_day").withColumn("_place", F.col("_used") + F.col("_rank"))
    late = F.coalesce(F.col("_place") > F.col("_room"), F.lit(False))
    work_on = open_day_number(start + F.floor((F.col("_place") - 1) / F.lit(per_day)))
    return placed.select("fix_id", "seamstress_id", "due_on", F.when(~late, work_on).alias("work_on"), late.alias("late"))
