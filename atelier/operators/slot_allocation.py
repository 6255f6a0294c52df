"""Booking the first free slot on or after a target day, for many requests at once.

Serving requests one at a time in ``(target_day, request_id)`` order, each
taking its studio's earliest free slot on or after its target that nobody took
yet, hands out free slots in increasing order. Request ``j`` therefore takes
free slot number ``s_j = max(s_{j-1} + 1, F(t_j) + 1)`` where ``F(t)`` counts
free slots before day ``t``. Unrolled per target day ``d`` with ``C_d`` requests
before it, the request ranked ``r`` within day ``d`` takes slot number

    C_d + r + max over request days e <= d of (F_e - C_e)

so the cursor becomes a few running aggregates over per-day totals and one
equi-join. When a studio runs out of free slots, its calendar continues with
virtual open days (15 slots each) starting at the studio's ``extend_from``
day; their number and position are pure date arithmetic, so only the slots
actually handed out are ever generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.operators.open_days import (
    FIRST_MINUTE,
    SLOTS_PER_DAY,
    STEP_MINUTES,
    minutes_array,
    open_day_number,
    open_days_before,
    slot_minute,
)
from atelier.operators.sequencing import sequence_within


def allocate_slots(
    requests: DataFrame,
    free_slots: DataFrame,
    extend_from: DataFrame,
    extend: bool = True,
) -> DataFrame:
    """Assign each request a distinct slot of its studio.

    ``requests``: ``studio_id, bride_id, target_date`` with unique non-NULL
    ``bride_id`` and non-NULL ``target_date``. ``free_slots``: the studios'
    free slots, ``studio_id, turn_date, turn_minute, turn_id`` (one row per
    studio, date and minute). ``extend_from``: ``studio_id, extend_from``, the
    first day new slots may be generated on for every studio that has requests.

    Returns the requests with ``turn_date``, ``turn_minute``, ``turn_id`` (NULL
    for a generated slot) and ``generated``. With ``extend=False`` no slot is
    generated: requests that find no existing free slot keep NULL slot columns
    (and ``generated`` false), while the others are served exactly as before.
    """
    key = ["studio_id"]
    wanted = requests.groupBy("studio_id", F.col("target_date").alias("day")).agg(
        F.count(F.lit(1)).alias("q")
    )
    offered = free_slots.groupBy("studio_id", F.col("turn_date").alias("day")).agg(
        F.count(F.lit(1)).alias("f")
    )
    days = (
        wanted.withColumn("f", F.lit(0).cast("long"))
        .unionByName(offered.withColumn("q", F.lit(0).cast("long")))
        .groupBy("studio_id", "day")
        .agg(F.sum("q").alias("q"), F.sum("f").alias("f"))
    )
    by_day = Window.partitionBy(*key).orderBy("day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*key)
    days = (
        days.withColumn("free_before", F.coalesce(F.sum("f").over(before), F.lit(0)))
        .withColumn("asked_before", F.coalesce(F.sum("q").over(before), F.lit(0)))
        .withColumn("free_total", F.sum("f").over(whole))
        .join(extend_from, key, "left")
        .withColumn("_open_from", open_days_before(F.col("extend_from")))
        .withColumn(
            "generated_before",
            F.greatest(open_days_before(F.col("day")) - F.col("_open_from"), F.lit(0)) * SLOTS_PER_DAY,
        )
        .withColumn(
            "_slack",
            F.when(
                F.col("q") > 0,
                F.col("free_before") + F.col("generated_before") - F.col("asked_before"),
            ),
        )
        .withColumn("offset", F.col("asked_before") + F.max("_slack").over(upto))
        .where(F.col("q") > 0)
        .select(
            "studio_id",
            F.col("day").alias("target_date"),
            "offset",
            "free_total",
            "_open_from",
        )
    )

    ranked = sequence_within(requests, ["studio_id", "target_date"], [], "bride_id", name="_rank")
    chosen = (
        ranked.join(days, ["studio_id", "target_date"])
        .withColumn("_slot_no", F.col("offset") + F.col("_rank"))
        .withColumn("generated", F.col("_slot_no") > F.col("free_total"))
        .withColumn("_g", F.col("_slot_no") - F.col("free_total") - 1)
    )
    numbered_free = sequence_within(
        free_slots.select("studio_id", "turn_date", "turn_minute", "turn_id"),
        ["studio_id"],
        ["turn_date"],
        "turn_minute",
        name="_slot_no",
    )
    existing = numbered_free.select(
        "studio_id",
        "_slot_no",
        F.col("turn_date").alias("_ex_date"),
        F.col("turn_minute").alias("_ex_minute"),
        F.col("turn_id").alias("_ex_id"),
    )
    g = F.col("_g")
    new_date = open_day_number(F.col("_open_from") + F.floor(g / SLOTS_PER_DAY))
    new_minute = slot_minute(F.pmod(g, F.lit(SLOTS_PER_DAY))).cast("int")
    if not extend:
        new_date, new_minute = F.lit(None).cast("date"), F.lit(None).cast("int")
    out = (
        chosen.join(existing, ["studio_id", "_slot_no"], "left")
        .withColumn("turn_date", F.when(F.col("generated"), new_date).otherwise(F.col("_ex_date")))
        .withColumn("turn_minute", F.when(F.col("generated"), new_minute).otherwise(F.col("_ex_minute")))
        .withColumn("turn_id", F.when(~F.col("generated"), F.col("_ex_id")))
        .drop("_rank", "offset", "free_total", "_open_from", "_slot_no", "_g", "_ex_date", "_ex_minute", "_ex_id")
    )
    return out if extend else out.withColumn("generated", F.lit(False))


def generated_days(booked: DataFrame, extend_from: DataFrame) -> DataFrame:
    """All 15 slots of every open day from ``extend_from`` up to the last generated booking.

    ``booked`` is the output of :func:`allocate_slots`. Returns
    ``studio_id, turn_date, turn_minute`` for the calendar days a booking run
    created, free slots included, one row per slot.
    """
    reach = (
        booked.where(F.col("generated"))
        .groupBy("studio_id")
        .agg(F.max("turn_date").alias("_last"))
        .join(extend_from, "studio_id")
        .withColumn("_from", open_days_before(F.col("extend_from")))
        .withColumn("_to", open_days_before(F.col("_last")))
    )
    return (
        reach.select("studio_id", F.explode(F.sequence("_from", "_to")).alias("_n"))
        .select("studio_id", open_day_number(F.col("_n")).alias("turn_date"))
        .select("studio_id", "turn_date", F.explode(minutes_array()).alias("turn_minute"))
    )


def fresh_id_base(existing: DataFrame) -> int:
    """The first id above every ``turn_id`` of ``existing`` (one scalar aggregate)."""
    return max(existing.agg(F.max("turn_id").alias("m")).first()["m"] or 0, 0) + 1


def with_fresh_turn_ids(new_slots: DataFrame, existing: DataFrame | None = None, base: int | None = None) -> DataFrame:
    """Give ``new_slots`` (``studio_id, turn_date, turn_minute`` on the slot grid) unused ids.

    Ids start at ``base`` (by default just above every ``turn_id`` of
    ``existing``). Each studio gets a run of ids as long as its span of new days,
    one behind the other, so any studio id and any date will do, and a recomputed
    partition gets the same ids. Only one row per studio is ever sorted.
    """
    if base is None:
        base = fresh_id_base(existing)
    spans = new_slots.groupBy("studio_id").agg(F.min("turn_date").alias("_first"), F.datediff(F.max("turn_date"), F.min("turn_date")).alias("_days"))
    earlier = Window.orderBy("studio_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("_days").cast("long") + 1).over(earlier), F.lit(0))
    spans = spans.select("studio_id", "_first", before.alias("_before"))
    position = ((F.col("turn_minute") - F.lit(FIRST_MINUTE)) / F.lit(STEP_MINUTES)).cast("long")
    day = F.col("_before") + F.datediff("turn_date", "_first")
    return (
        new_slots.join(spans, "studio_id")
        .withColumn("turn_id", F.lit(base) + day * SLOTS_PER_DAY + position)
        .drop("_first", "_before")
    )
