"""Appointment calendars: upkeep, extension and validation.

Each studio keeps 30-minute slots from 08:30 to 15:30, Sunday to Thursday. The
daily upkeep drops slots more than a week old and generates the missing days
up to two months ahead. Calendars are bounded in length (they grow by adding
studios), so windows partitioned by studio stay small however large the
chain becomes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions.rules import FITTING, PICKUP, as_date, as_timestamp
from atelier.operators.open_days import (
    FIRST_MINUTE,
    LAST_MINUTE,
    SLOTS_PER_DAY,
    STEP_MINUTES,
    is_open_day,
    minutes_array,
)
from atelier.operators.slot_allocation import with_fresh_turn_ids

APPOINTMENT_COLUMNS = ["turn_id", "studio_id", "turn_date", "turn_minute", "bride_id", "turn_type"]


def keep_from(as_of: dt.datetime, keep_days: int = 7) -> dt.date:
    """First slot date that survives a purge at ``as_of``.

    A slot goes when its date, taken as midnight, is earlier than ``as_of``
    minus ``keep_days``; the cut is turned into a date bound on the driver so
    the filter reaches the Parquet scan (and partition pruning) as is.
    """
    cutoff = as_timestamp(as_of) - dt.timedelta(days=keep_days)
    day = cutoff.date()
    return day if cutoff == dt.datetime(day.year, day.month, day.day) else day + dt.timedelta(days=1)


def purge_old_appointments(appointments: DataFrame, as_of: dt.datetime, keep_days: int = 7) -> DataFrame:
    """Slots dated within the last ``keep_days`` before ``as_of`` or later, booked or not."""
    return appointments.where(F.col("turn_date") >= F.lit(keep_from(as_of, keep_days))).select(*APPOINTMENT_COLUMNS)


def calendar_window(
    appointments: DataFrame, as_of: dt.datetime, keep_days: int = 7, months_ahead: int = 2, until: dt.date | None = None
) -> DataFrame:
    """``studio_id, start_date, end_date`` (end exclusive) for slot generation.

    Start is the day after the studio's latest slot that survives the purge,
    or the day of ``as_of`` when none does; the end is ``until``, or else two months ahead. One
    aggregate, no join: the purge is a condition inside ``max``.
    """
    today = as_date(as_of)
    first_kept = keep_from(as_of, keep_days)
    end = F.add_months(F.lit(today), months_ahead) if until is None else F.lit(until)
    latest = F.max(F.when(F.col("turn_date") >= F.lit(first_kept), F.col("turn_date")))
    return (
        appointments.groupBy("studio_id")
        .agg(latest.alias("_latest"))
        .select(
            "studio_id",
            F.coalesce(F.date_add("_latest", 1), F.lit(today)).alias("start_date"),
            end.alias("end_date"),
        )
    )


def open_day_slots(windows: DataFrame, legacy_first_day: bool = False) -> DataFrame:
    """``studio_id, turn_date, turn_minute`` for every open day in ``[start_date, end_date)``.

    With ``legacy_first_day`` the first day of a window is always kept, and so
    is the day after it when the window starts on a Friday: the behaviour of
    the salon's older calendar procedure, which skipped the weekend only when
    stepping onto a Friday.
    """
    days = windows.where(F.col("start_date") < F.col("end_date")).select(
        "studio_id", "start_date", F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias("turn_date")
    )
    keep = is_open_day(F.col("turn_date"))
    if legacy_first_day:
        starts_friday = F.dayofweek("start_date") == 6
        keep = keep | (F.col("turn_date") == F.col("start_date")) | (
            starts_friday & (F.col("turn_date") == F.date_add("start_date", 1))
        )
    return days.where(keep).select("studio_id", "turn_date", F.explode(minutes_array()).alias("turn_minute"))


def as_new_appointments(slots: DataFrame, existing: DataFrame, id_base: int | None = None) -> DataFrame:
    """Free appointment rows for ``slots``, with ids unused in ``existing`` (or from ``id_base``)."""
    return with_fresh_turn_ids(slots, existing, id_base).select(
        "turn_id",
        "studio_id",
        "turn_date",
        F.col("turn_minute").cast("int"),
        F.lit(None).cast("long").alias("bride_id"),
        F.lit(None).cast("string").alias("turn_type"),
    )


def generate_appointment_slots(
    appointments: DataFrame,
    as_of: dt.datetime,
    keep_days: int = 7,
    legacy_first_day: bool = False,
    until: dt.date | None = None,
) -> DataFrame:
    """The free slots each studio's calendar is missing over its window (see :func:`calendar_window`)."""
    windows = calendar_window(appointments, as_of, keep_days, until=until)
    return as_new_appointments(open_day_slots(windows, legacy_first_day), appointments)


def refresh_appointment_calendar(
    appointments: DataFrame, as_of: dt.datetime, keep_days: int = 7, until: dt.date | None = None
) -> DataFrame:
    """Daily upkeep: purged calendar plus the slots up to ``until``. Running it twice changes nothing."""
    return purge_old_appointments(appointments, as_of, keep_days).unionByName(
        generate_appointment_slots(appointments, as_of, keep_days, until=until)
    )


def studio_day_utilization(appointments: DataFrame) -> DataFrame:
    """Per studio and day: slots, booked, pickups, fittings and free."""
    return (
        appointments.groupBy("studio_id", "turn_date")
        .agg(
            F.count(F.lit(1)).alias("slots"),
            F.count("bride_id").alias("booked"),
            F.count(F.when(F.col("turn_type") == PICKUP, 1)).alias("pickups"),
            F.count(F.when(F.col("turn_type") == FITTING, 1)).alias("fittings"),
        )
        .withColumn("free", F.col("slots") - F.col("booked"))
    )


def turn_id_collisions(appointments: DataFrame) -> DataFrame:
    """Slot ids carried by more than one slot, with where and when they occur."""
    return (
        appointments.groupBy("turn_id")
        .agg(
            F.count(F.lit(1)).alias("slots"),
            F.countDistinct("studio_id").alias("studios"),
            F.min("turn_date").alias("first_date"),
            F.max("turn_date").alias("last_date"),
        )
        .where(F.col("slots") >= 2)
    )


def calendar_anomalies(appointments: DataFrame) -> DataFrame:
    """Days that break the opening rules: ``missing_day``, ``closed_day`` or ``partial_day``.

    Every date between a studio's first and last slot is checked. A day is
    partial when its distinct start minutes are not exactly the 15 of the grid.
    """
    on_grid = (
        F.col("turn_minute").between(FIRST_MINUTE, LAST_MINUTE)
        & (F.pmod(F.col("turn_minute") - F.lit(FIRST_MINUTE), F.lit(STEP_MINUTES)) == 0)
    )
    per_day = appointments.groupBy("studio_id", F.col("turn_date").alias("day")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.countDistinct(F.when(on_grid, F.col("turn_minute"))).alias("_grid"),
        F.count(F.when(~on_grid, 1)).alias("_off_grid"),
    )
    span = appointments.groupBy("studio_id").agg(F.min("turn_date").alias("_a"), F.max("turn_date").alias("_b"))
    days = span.select("studio_id", F.explode(F.sequence("_a", "_b")).alias("day"))
    checked = days.join(per_day, ["studio_id", "day"], "left")
    open_day = is_open_day(F.col("day"))
    issue = (
        F.when(open_day & F.col("slots").isNull(), F.lit("missing_day"))
        .when(~open_day & F.col("slots").isNotNull(), F.lit("closed_day"))
        .when(open_day & ((F.col("_grid") != SLOTS_PER_DAY) | (F.col("_off_grid") > 0)), F.lit("partial_day"))
    )
    return (
        checked.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("studio_id", "day", "issue", F.coalesce(F.col("slots"), F.lit(0)).cast("long").alias("slots"))
    )


# DuckDB statements for the snapshot run (as_of 2026-06-16 10:00).
PURGE_OLD_APPOINTMENTS_SQL = """
SELECT * FROM appointments WHERE CAST(turn_date AS TIMESTAMP) >= TIMESTAMP '2026-06-09 10:00:00'
"""

CALENDAR_WINDOW_SQL = """
SELECT studio_id,
  coalesce(CAST(max(turn_date) FILTER (WHERE CAST(turn_date AS TIMESTAMP) >= TIMESTAMP '2026-06-09 10:00:00') + 1 AS DATE),
           DATE '2026-06-16') AS start_date,
  DATE '2026-08-16' AS end_date
FROM appointments GROUP BY studio_id
"""

_GENERATED_KEYS_SQL = f"""
WITH w AS ({CALENDAR_WINDOW_SQL}),
d AS (
  SELECT studio_id, CAST(unnest(generate_series(start_date, end_date - 1, INTERVAL 1 DAY)) AS DATE) AS turn_date
  FROM w WHERE start_date < end_date
)
SELECT studio_id, turn_date, CAST(unnest(generate_series(510, 930, 30)) AS INTEGER) AS turn_minute
FROM d WHERE dayofweek(turn_date) < 5
"""

# Generated ids are left open, so the check covers every column but the id.
GENERATE_APPOINTMENT_SLOTS_SQL = f"""
SELECT studio_id, turn_date, turn_minute, CAST(NULL AS BIGINT) AS bride_id, CAST(NULL AS VARCHAR) AS turn_type
FROM ({_GENERATED_KEYS_SQL})
"""

STUDIO_DAY_UTILIZATION_SQL = """
SELECT studio_id, turn_date, count(*) AS slots, count(bride_id) AS booked,
  count(*) FILTER (WHERE turn_type = 'Pickup') AS pickups, count(*) FILTER (WHERE turn_type = 'Fitting') AS fittings,
  count(*) - count(bride_id) AS free
FROM appointments GROUP BY studio_id, turn_date
"""

TURN_ID_COLLISIONS_SQL = """
SELECT turn_id, count(*) AS slots, count(DISTINCT studio_id) AS studios, min(turn_date) AS first_date,
  max(turn_date) AS last_date
FROM appointments GROUP BY turn_id HAVING count(*) >= 2
"""

CALENDAR_ANOMALIES_SQL = """
WITH span AS (SELECT studio_id, min(turn_date) AS a, max(turn_date) AS b FROM appointments GROUP BY studio_id),
days AS (SELECT studio_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
per AS (
  SELECT studio_id, turn_date AS day, count(*) AS slots,
    list_sort(list_distinct(list(turn_minute))) AS minutes
  FROM appointments GROUP BY studio_id, turn_date
),
j AS (
  SELECT d.studio_id, d.day, p.slots, p.minutes, dayofweek(d.day) < 5 AS open_day
  FROM days d LEFT JOIN per p ON d.studio_id = p.studio_id AND d.day = p.day
)
SELECT studio_id, day,
  CASE WHEN open_day AND slots IS NULL THEN 'missing_day'
       WHEN NOT open_day AND slots IS NOT NULL THEN 'closed_day'
       ELSE 'partial_day' END AS issue,
  coalesce(slots, 0) AS slots
FROM j
WHERE (open_day AND slots IS NULL) OR (NOT open_day AND slots IS NOT NULL)
   OR (open_day AND slots IS NOT NULL AND minutes <> [510, 540, 570, 600, 630, 660, 690, 720, 750, 780, 810, 840, 870, 900, 930])
"""
