"""Pickup booking: give brides a pickup slot a week before their wedding.

A bride's target is her wedding day minus seven days; she gets her studio's
first free slot on or after it. The batch job serves every pending bride of a
studio in ``(target_date, bride_id)`` order without double-booking, and extends
the studio's calendar with new open days when its free slots run out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.functions.rules import PICKUP, as_date
from atelier.operators.open_days import FIRST_MINUTE, is_open_day, open_day_number, open_days_before
from atelier.operators.slot_allocation import allocate_slots, generated_days
from atelier.plans.calendar import APPOINTMENT_COLUMNS, as_new_appointments
from atelier.sources.workspace import materialize

BRIDE_COLUMNS = ["bride_id", "bride_name", "bride_phone", "event_date", "studio_id"]
SLOT_KEY = ["studio_id", "turn_date", "turn_minute"]


def pickup_targets(brides: DataFrame, lead_days: int = 7) -> DataFrame:
    """``bride_id, studio_id, event_date, target_date`` (NULL target without a wedding date)."""
    return brides.select(
        "bride_id", "studio_id", "event_date", F.date_sub("event_date", lead_days).alias("target_date")
    )


def pickup_holders(appointments: DataFrame) -> DataFrame:
    """``bride_id`` of every bride holding a slot typed exactly ``Pickup``."""
    return appointments.where((F.col("turn_type") == PICKUP) & F.col("bride_id").isNotNull()).select("bride_id")


def pending_brides(brides: DataFrame, appointments: DataFrame) -> DataFrame:
    """Brides with no pickup appointment yet (a NULL-bride pickup slot blocks nobody)."""
    return brides.select(*BRIDE_COLUMNS).join(pickup_holders(appointments), "bride_id", "left_anti")


def free_slots(appointments: DataFrame) -> DataFrame:
    """Slots without a bride, whatever their type."""
    return appointments.where(F.col("bride_id").isNull()).select("studio_id", "turn_date", "turn_minute", "turn_id")


def first_free_slot(brides: DataFrame, appointments: DataFrame, lead_days: int = 7) -> DataFrame:
    """Each bride's earliest free slot at her studio on or after her target, reserving nothing.

    A forward as-of lookup: the distinct target days and each day's first free
    slot are unioned per studio, and a running minimum over later days (a
    window over days, never over brides) carries the next free slot back to
    every target day, which is then joined to the brides.
    """
    targets = pickup_targets(brides, lead_days).where(F.col("target_date").isNotNull())
    day_num = F.unix_date(F.col("day"))
    firsts = (
        free_slots(appointments)
        .groupBy("studio_id", F.col("turn_date").alias("day"))
        .agg(F.min(F.struct("turn_minute", "turn_id")).alias("_first"))
        .select("studio_id", "day", F.struct(day_num.alias("d"), F.col("_first.turn_minute").alias("m"), F.col("_first.turn_id").alias("i")).alias("_cand"))
    )
    asked = targets.select("studio_id", F.col("target_date").alias("day")).distinct()
    later = Window.partitionBy("studio_id").orderBy(day_num.desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    answers = (
        asked.withColumn("_cand", F.lit(None).cast(firsts.schema["_cand"].dataType))
        .withColumn("_asked", F.lit(True))
        .unionByName(firsts.withColumn("_asked", F.lit(False)))
        .withColumn("_next", F.min("_cand").over(later))
        .where(F.col("_asked"))
        .select(
            "studio_id",
            F.col("day").alias("target_date"),
            F.col("_next.i").alias("turn_id"),
            F.date_from_unix_date(F.col("_next.d")).alias("turn_date"),
            F.col("_next.m").alias("turn_minute"),
        )
    )
    return targets.join(answers, ["studio_id", "target_date"], "left").select(
        "bride_id", "target_date", "turn_id", "turn_date", "turn_minute"
    )


def calendar_extension(brides: DataFrame, appointments: DataFrame, lead_days: int = 7) -> DataFrame:
    """Slots a studio needs so its calendar reaches its brides' latest target pickup date.

    Covers every open day after the studio's last slot up to the first open day
    on or after the latest target. Studios without slots get nothing.
    """
    last = appointments.groupBy("studio_id").agg(F.max("turn_date").alias("_last"))
    reach = pickup_targets(brides, lead_days).groupBy("studio_id").agg(F.max("target_date").alias("_t"))
    days = (
        last.join(reach, "studio_id")
        .where(F.col("_t") > F.col("_last"))
        .withColumn("_until", open_day_number(open_days_before(F.col("_t"))))
        .select("studio_id", F.explode(F.sequence(F.date_add("_last", 1), F.col("_until"))).alias("turn_date"))
        .where(is_open_day(F.col("turn_date")))
    )
    slots = days.select("studio_id", "turn_date", F.explode(F.sequence(F.lit(510), F.lit(930), F.lit(30))).alias("turn_minute"))
    return as_new_appointments(slots, appointments)


def extension_start(requests: DataFrame, appointments: DataFrame, as_of: dt.date) -> DataFrame:
    """``studio_id, extend_from``: the day after the studio's last slot, or ``as_of`` without slots."""
    last = appointments.groupBy("studio_id").agg(F.max("turn_date").alias("_last"))
    return (
        requests.select("studio_id")
        .distinct()
        .join(last, "studio_id", "left")
        .select("studio_id", F.coalesce(F.date_add("_last", 1), F.lit(as_of)).alias("extend_from"))
    )


def book_requests(
    requests: DataFrame, appointments: DataFrame, as_of: dt.date, extend: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Allocate ``requests`` (``studio_id, bride_id, target_date``) and return ``(booked, extend_from)``.

    With ``extend=False`` only existing free slots are used; requests left
    without one have NULL slot columns.
    """
    # Requests and free slots are each read by several steps: compute them once,
    # and keep the allocation itself, which both the bookings and the calendar use.
    requests = materialize(requests)
    start = extension_start(requests, appointments, as_of)
    offered = materialize(
        free_slots(appointments).join(requests.select("studio_id").distinct(), "studio_id", "left_semi")
    )
    return materialize(allocate_slots(requests, offered, start, extend)), start


def apply_bookings(appointments: DataFrame, booked: DataFrame, extend_from: DataFrame) -> DataFrame:
    """The calendar after a booking run.

    Booked slots get the bride and type ``Pickup``; generated days are added in
    full (free slots included) up to the last generated booking of each studio,
    with fresh slot ids.
    """
    marks = booked.where(F.col("turn_date").isNotNull()).select(*SLOT_KEY, F.col("bride_id").alias("_bride"))

    def mark(rows: DataFrame) -> DataFrame:
        return rows.join(marks, SLOT_KEY, "left").select(
            "turn_id",
            "studio_id",
            "turn_date",
            "turn_minute",
            F.coalesce(F.col("_bride"), F.col("bride_id")).alias("bride_id"),
            F.when(F.col("_bride").isNotNull(), F.lit(PICKUP)).otherwise(F.col("turn_type")).alias("turn_type"),
        )

    added = as_new_appointments(generated_days(booked, extend_from), appointments)
    return mark(appointments.select(*APPOINTMENT_COLUMNS)).unionByName(mark(added))


def calendar_changes(
    appointments: DataFrame, booked: DataFrame, extend_from: DataFrame, id_base: int | None = None
) -> DataFrame:
    """Only the slots a booking run changed or added: booked existing slots and generated days."""
    marks = booked.where(F.col("turn_date").isNotNull()).select(*SLOT_KEY, F.col("bride_id").alias("_bride"))
    touched = appointments.select(*APPOINTMENT_COLUMNS).join(marks, SLOT_KEY)
    added = as_new_appointments(generated_days(booked, extend_from), appointments, id_base).join(
        marks, SLOT_KEY, "left"
    )
    return touched.unionByName(added).select(
        "turn_id",
        "studio_id",
        "turn_date",
        "turn_minute",
        F.coalesce(F.col("_bride"), F.col("bride_id")).alias("bride_id"),
        F.when(F.col("_bride").isNotNull(), F.lit(PICKUP)).otherwise(F.col("turn_type")).alias("turn_type"),
    )


def pickup_requests(brides: DataFrame, appointments: DataFrame, lead_days: int = 7) -> DataFrame:
    """Pending brides with a wedding date, as ``studio_id, bride_id, target_date``."""
    return (
        pending_brides(brides, appointments)
        .where(F.col("event_date").isNotNull())
        .select("studio_id", "bride_id", F.date_sub("event_date", lead_days).alias("target_date"))
    )


def upcoming_requests(
    brides: DataFrame, appointments: DataFrame, as_of: dt.date | dt.datetime, lead_days: int = 7
) -> DataFrame:
    """Pending brides whose target pickup date is on or after ``as_of``."""
    return pickup_requests(brides, appointments, lead_days).where(F.col("target_date") >= F.lit(as_date(as_of)))


def latest_request(brides: DataFrame, appointments: DataFrame, lead_days: int = 7) -> DataFrame:
    """The pending bride with the latest target, lowest id on a tie (a per-task top-1)."""
    return pickup_requests(brides, appointments, lead_days).orderBy(F.desc("target_date"), F.asc("bride_id")).limit(1)


def book_all_pickups(
    brides: DataFrame,
    appointments: DataFrame,
    as_of: dt.date | dt.datetime,
    lead_days: int = 7,
    extend: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Book every pending bride whose target is on or after ``as_of``.

    Returns ``(bookings, calendar)``: ``bride_id, studio_id, target_date,
    turn_date, turn_minute`` per request, and the updated calendar. With
    ``extend=False`` calendars are not extended and brides who find no free
    slot stay unbooked (NULL slot columns).
    """
    requests = upcoming_requests(brides, appointments, as_of, lead_days)
    booked, start = book_requests(requests, appointments, as_date(as_of), extend)
    bookings = booked.select("bride_id", "studio_id", "target_date", "turn_date", "turn_minute")
    return bookings, apply_bookings(appointments, booked, start)


def chosen_request(brides: DataFrame, bride_id: int, lead_days: int = 7) -> DataFrame:
    """The named bride's request, whether or not a pickup is booked already; empty without a wedding date."""
    named = brides.where((F.col("bride_id") == bride_id) & F.col("event_date").isNotNull())
    return named.select("studio_id", "bride_id", F.date_sub("event_date", lead_days).alias("target_date"))


def book_one(request: DataFrame, appointments: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Give a single request its studio's first free slot, or the first slot of a new day.

    Returns ``(booked, extend_from)`` like :func:`book_requests`, without ranking
    any other request: one filtered scan of the studio's free slots.
    """
    request = materialize(request)
    start = extension_start(request, appointments, as_of)
    slot = F.min(F.struct("turn_date", "turn_minute", "turn_id")).alias("_slot")
    free = free_slots(appointments).join(request, "studio_id").where(F.col("turn_date") >= F.col("target_date"))
    new_day = open_day_number(F.greatest(open_days_before(F.col("target_date")), open_days_before(F.col("extend_from"))))
    booked = (
        request.join(free.groupBy("bride_id").agg(slot), "bride_id", "left")
        .join(start, "studio_id")
        .select(
            "studio_id",
            "bride_id",
            "target_date",
            F.coalesce("_slot.turn_date", new_day).alias("turn_date"),
            F.coalesce("_slot.turn_minute", F.lit(FIRST_MINUTE)).cast("int").alias("turn_minute"),
            F.col("_slot.turn_id").alias("turn_id"),
            F.col("_slot").isNull().alias("generated"),
        )
    )
    return materialize(booked), start


def book_pickup(
    brides: DataFrame,
    appointments: DataFrame,
    as_of: dt.date | dt.datetime,
    lead_days: int = 7,
    bride_id: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Book the named bride, or else the pending one with the latest target (lowest id on a tie).

    Returns ``(booking, calendar)``: one row ``bride_id, studio_id,
    target_date, turn_date, turn_minute, generated`` and the updated calendar.
    """
    request = latest_request(brides, appointments, lead_days) if bride_id is None else chosen_request(brides, bride_id, lead_days)
    booked, start = book_one(request, appointments, as_date(as_of))
    booking = booked.select("bride_id", "studio_id", "target_date", "turn_date", "turn_minute", "generated")
    return booking, apply_bookings(appointments, booked, start)


def duplicate_pickups(appointments: DataFrame) -> DataFrame:
    """Brides holding two or more ``Pickup`` slots."""
    return (
        appointments.where((F.col("turn_type") == PICKUP) & F.col("bride_id").isNotNull())
        .groupBy("bride_id")
        .agg(
            F.count(F.lit(1)).alias("pickups"),
            F.min("turn_date").alias("first_date"),
            F.max("turn_date").alias("last_date"),
            F.countDistinct("studio_id").alias("studios"),
        )
        .where(F.col("pickups") >= 2)
    )


def pickup_lead_days(appointments: DataFrame, brides: DataFrame) -> DataFrame:
    """Days between each booked pickup and the bride's wedding (negative when after it)."""
    return (
        appointments.where(F.col("turn_type") == PICKUP)
        .select("studio_id", "turn_date", "turn_minute", "bride_id")
        .join(brides.where(F.col("event_date").isNotNull()).select("bride_id", "event_date"), "bride_id")
        .select(
            "studio_id",
            "turn_date",
            "turn_minute",
            "bride_id",
            "event_date",
            F.datediff("event_date", "turn_date").alias("lead_days"),
        )
    )


def week_start(day):
    """The Sunday a date's week starts on."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def studio_pickup_capacity(
    brides: DataFrame, appointments: DataFrame, as_of: dt.date | dt.datetime, lead_days: int = 7
) -> DataFrame:
    """Per studio and week from ``as_of``: pending pickups against free slots.

    ``requests`` counts pending brides whose target falls in the week,
    ``free_slots`` the free slots dated that week, and ``unmet`` how many of the
    requests up to that week find no free slot in their own week or a later one
    up to it, which is where the calendar will have to be extended. Both sides are aggregated per week before they meet.
    """
    today = as_date(as_of)
    asked = (
        upcoming_requests(brides, appointments, today, lead_days)
        .groupBy("studio_id", week_start(F.col("target_date")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    offered = (
        free_slots(appointments)
        .where(F.col("turn_date") >= F.lit(today))
        .groupBy("studio_id", week_start(F.col("turn_date")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("free_slots"))
    )
    weeks = asked.join(offered, ["studio_id", "week_start"], "full").select(
        "studio_id",
        "week_start",
        F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests"),
        F.coalesce(F.col("free_slots"), F.lit(0)).cast("long").alias("free_slots"),
    )
    running = Window.partitionBy("studio_id").orderBy("week_start")
    balance = F.sum(F.col("requests") - F.col("free_slots")).over(running)
    # Slots left over in a week are gone once it has passed, so the balance never starts a week below zero.
    unused = F.least(F.min("_balance").over(running), F.lit(0))
    return (
        weeks.withColumn("_balance", balance).withColumn("unmet", (F.col("_balance") - unused).cast("long")).drop("_balance")
    )


# DuckDB statements computing the same results.
STUDIO_PICKUP_CAPACITY_SQL = """
WITH pending AS (
  SELECT studio_id, CAST(event_date - 7 AS DATE) AS target_date FROM brides
  WHERE event_date IS NOT NULL AND event_date - 7 >= DATE '2026-06-16'
    AND bride_id NOT IN (SELECT bride_id FROM appointments WHERE turn_type = 'Pickup' AND bride_id IS NOT NULL)
),
asked AS (
  SELECT studio_id, CAST(target_date - CAST(dayofweek(target_date) AS INTEGER) AS DATE) AS week_start, count(*) AS requests
  FROM pending GROUP BY 1, 2
),
offered AS (
  SELECT studio_id, CAST(turn_date - CAST(dayofweek(turn_date) AS INTEGER) AS DATE) AS week_start, count(*) AS free_slots
  FROM appointments WHERE bride_id IS NULL AND turn_date >= DATE '2026-06-16' GROUP BY 1, 2
),
weeks AS (
  SELECT coalesce(a.studio_id, o.studio_id) AS studio_id, coalesce(a.week_start, o.week_start) AS week_start,
    coalesce(a.requests, 0) AS requests, coalesce(o.free_slots, 0) AS free_slots
  FROM asked a FULL JOIN offered o ON a.studio_id = o.studio_id AND a.week_start = o.week_start
)
, balances AS (
  SELECT *, sum(requests - free_slots) OVER (PARTITION BY studio_id ORDER BY week_start) AS balance FROM weeks
)
SELECT studio_id, week_start, requests, free_slots,
  CAST(balance - least(0, min(balance) OVER (PARTITION BY studio_id ORDER BY week_start)) AS BIGINT) AS unmet
FROM balances
"""

PICKUP_TARGETS_SQL = """
SELECT bride_id, studio_id, event_date, CAST(event_date - 7 AS DATE) AS target_date FROM brides
"""

PENDING_BRIDES_SQL = """
SELECT bride_id, bride_name, bride_phone, event_date, studio_id FROM brides
WHERE bride_id NOT IN (SELECT bride_id FROM appointments WHERE turn_type = 'Pickup' AND bride_id IS NOT NULL)
"""

FIRST_FREE_SLOT_SQL = """
WITH t AS (SELECT bride_id, studio_id, CAST(event_date - 7 AS DATE) AS target_date FROM brides WHERE event_date IS NOT NULL),
c AS (
  SELECT t.bride_id, a.turn_id, a.turn_date, a.turn_minute,
    row_number() OVER (PARTITION BY t.bride_id ORDER BY a.turn_date, a.turn_minute) AS rn
  FROM t JOIN appointments a ON a.studio_id = t.studio_id AND a.turn_date >= t.target_date AND a.bride_id IS NULL
)
SELECT t.bride_id, t.target_date, c.turn_id, c.turn_date, c.turn_minute
FROM t LEFT JOIN c ON t.bride_id = c.bride_id AND c.rn = 1
"""

DUPLICATE_PICKUPS_SQL = """
SELECT bride_id, count(*) AS pickups, min(turn_date) AS first_date, max(turn_date) AS last_date,
  count(DISTINCT studio_id) AS studios
FROM appointments WHERE turn_type = 'Pickup' AND bride_id IS NOT NULL GROUP BY bride_id HAVING count(*) >= 2
"""

PICKUP_LEAD_DAYS_SQL = """
SELECT a.studio_id, a.turn_date, a.turn_minute, a.bride_id, b.event_date,
  CAST(b.event_date - a.turn_date AS INTEGER) AS lead_days
FROM appointments a JOIN brides b ON a.bride_id = b.bride_id
WHERE a.turn_type = 'Pickup' AND b.event_date IS NOT NULL
"""

# Generated ids are left open, so the check covers every column but the id.
CALENDAR_EXTENSION_SQL = """
WITH last AS (SELECT studio_id, max(turn_date) AS last FROM appointments GROUP BY studio_id),
reach AS (SELECT studio_id, max(event_date) - 7 AS t FROM brides GROUP BY studio_id),
w AS (
  SELECT l.studio_id, l.last,
    CAST(r.t + CASE dayofweek(r.t) WHEN 5 THEN 2 WHEN 6 THEN 1 ELSE 0 END AS DATE) AS until
  FROM last l JOIN reach r ON l.studio_id = r.studio_id WHERE r.t > l.last
),
d AS (SELECT studio_id, CAST(unnest(generate_series(last + 1, until, INTERVAL 1 DAY)) AS DATE) AS turn_date FROM w)
SELECT studio_id, turn_date, CAST(unnest(generate_series(510, 930, 30)) AS INTEGER) AS turn_minute,
  CAST(NULL AS BIGINT) AS bride_id, CAST(NULL AS VARCHAR) AS turn_type
FROM d WHERE dayofweek(turn_date) < 5
"""
