"""The floor manager's daily lists: pickups due today and dresses not returned.

A pickup is due when a bride holds a ``Pickup`` appointment today and a rental
of hers has not been collected. A return is overdue once the wedding is at
least a day past and the dress is not back, whether or not it was ever taken.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.rules import PICKUP
from atelier.plans.common import brides_with_event, distinct_rentals, left_join_nullable
from atelier.sources.commits import committed, read_committed, write_committed_by

MOVEMENT_COLUMNS = ["bride_id", "bride_name", "bride_phone", "dress_id", "action", "paid"]
OVERDUE_RETURN = "Overdue Return"


def pickups_due(brides: DataFrame, rentals: DataFrame, appointments: DataFrame, today: dt.date) -> DataFrame:
    """One row per (uncollected rental, pickup appointment today) of the same bride."""
    slots = appointments.where(
        (F.col("turn_date") == F.lit(today)) & (F.col("turn_type") == PICKUP) & F.col("bride_id").isNotNull()
    ).select("bride_id")
    waiting = (
        distinct_rentals(rentals.select("rental_id", "bride_id", "dress_id", "paid", "taken_on"))
        .where(F.col("taken_on").isNull())
        .select("bride_id", "dress_id", "paid")
    )
    return (
        waiting.join(slots, "bride_id")
        .join(brides.select("bride_id", "bride_name", "bride_phone"), "bride_id")
        .select("bride_id", "bride_name", "bride_phone", "dress_id", F.lit(PICKUP).alias("action"), "paid")
    )


def overdue_returns(brides: DataFrame, rentals: DataFrame, today: dt.date, min_days: int = 1) -> DataFrame:
    """One row per rental not returned whose wedding was ``min_days`` or more days ago."""
    last_event = today - dt.timedelta(days=min_days)
    past = brides_with_event(brides, "bride_name", "bride_phone").where(F.col("event_date") <= F.lit(last_event))
    return (
        distinct_rentals(rentals.select("rental_id", "bride_id", "dress_id", "paid", "returned_on"))
        .where(F.col("returned_on").isNull())
        .select("bride_id", "dress_id", "paid")
        .join(past, "bride_id")
        .select("bride_id", "bride_name", "bride_phone", "dress_id", F.lit(OVERDUE_RETURN).alias("action"), "paid")
    )


def daily_movements(
    brides: DataFrame, rentals: DataFrame, appointments: DataFrame, today: dt.date, min_days: int = 1
) -> DataFrame:
    """Today's pickups and overdue returns as one list with identical rows merged."""
    return (
        pickups_due(brides, rentals, appointments, today)
        .unionByName(overdue_returns(brides, rentals, today, min_days))
        .distinct()
    )


def movements_over_days(
    brides: DataFrame,
    rentals: DataFrame,
    appointments: DataFrame,
    days: list[dt.date],
    min_days: int = 1,
) -> DataFrame:
    """The daily list for every day in ``days`` at once, with a leading ``day`` column.

    Pickups come from the appointments of those days. An overdue rental is
    listed on every requested day from ``min_days`` after its wedding, which is
    generated per rental with ``sequence`` over the requested range (no join of
    rentals against days).
    """
    if not days:
        raise ValueError("no days requested")
    first, last = min(days), max(days)
    people = brides.select("bride_id", "bride_name", "bride_phone")
    slots = appointments.where(
        F.col("turn_date").between(F.lit(first), F.lit(last))
        & F.col("turn_date").isin(days)
        & (F.col("turn_type") == PICKUP)
        & F.col("bride_id").isNotNull()
    ).select("bride_id", F.col("turn_date").alias("day"))
    rows = distinct_rentals(rentals.select("rental_id", "bride_id", "dress_id", "paid", "taken_on", "returned_on"))
    pickups = (
        rows.where(F.col("taken_on").isNull())
        .select("bride_id", "dress_id", "paid")
        .join(slots, "bride_id")
        .join(people, "bride_id")
        .withColumn("action", F.lit(PICKUP))
    )
    past = brides_with_event(brides, "bride_name", "bride_phone").where(
        F.col("event_date") <= F.lit(last - dt.timedelta(days=min_days))
    )
    overdue = (
        rows.where(F.col("returned_on").isNull())
        .select("bride_id", "dress_id", "paid")
        .join(past, "bride_id")
        .withColumn(
            "day",
            F.explode(
                F.sequence(F.greatest(F.date_add("event_date", min_days), F.lit(first)), F.lit(last))
            ),
        )
        .where(F.col("day").isin(days))
        .withColumn("action", F.lit(OVERDUE_RETURN))
    )
    return (
        pickups.select("day", *MOVEMENT_COLUMNS)
        .unionByName(overdue.select("day", *MOVEMENT_COLUMNS))
        .distinct()
    )


BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("bride_id", T.LongType()),
        T.StructField("bride_name", T.StringType()),
        T.StructField("bride_phone", T.StringType()),
        T.StructField("dress_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("paid", T.BooleanType()),
    ]
)


def written_days(spark: SparkSession, out_path: str) -> set[dt.date]:
    """Days already committed under ``out_path``, days without movements included (one marker per day)."""
    done = committed(spark, out_path, ["day"])
    return set() if done is None else {row["day"] for row in done.select(F.col("day").cast("date").alias("day")).collect()}


def daily_movements_backfill(
    brides: DataFrame,
    rentals: DataFrame,
    appointments: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    out_path: str,
    min_days: int = 1,
    days_per_pass: int = 31,
) -> DataFrame:
    """Rebuild the daily list for every day from ``first_day`` to ``last_day`` into ``out_path``.

    Up to ``days_per_pass`` days are computed in one pass over the tables. Each is
    committed on its own, a day without movements too. A rerun after a stop computes
    only the days that are not committed, and never touches the others. Returns the
    whole backfill as committed under ``out_path``.
    """
    spark = brides.sparkSession
    wanted = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    missing = sorted(set(wanted) - written_days(spark, out_path))
    for i in range(0, len(missing), days_per_pass):
        days = missing[i : i + days_per_pass]
        write_committed_by(movements_over_days(brides, rentals, appointments, days, min_days), out_path, "day", days)
    return read_committed(spark, out_path, ["day"], BACKFILL_SCHEMA).where(
        F.col("day").between(F.lit(first_day), F.lit(last_day))
    )


def overdue_unpaid_rentals(brides: DataFrame, rentals: DataFrame, today: dt.date, min_days: int = 1) -> DataFrame:
    """Overdue rentals not marked paid, with ``days_overdue`` since the wedding."""
    last_event = today - dt.timedelta(days=min_days)
    past = brides_with_event(brides, "bride_phone").where(F.col("event_date") <= F.lit(last_event))
    return (
        distinct_rentals(rentals.select("rental_id", "bride_id", "dress_id", "paid", "returned_on"))
        .where(F.col("returned_on").isNull() & ~F.coalesce(F.col("paid"), F.lit(False)))
        .select("rental_id", "bride_id", "dress_id", "paid")
        .join(past, "bride_id")
        .select(
            "rental_id",
            "bride_id",
            "bride_phone",
            "dress_id",
            "event_date",
            F.datediff(F.lit(today), F.col("event_date")).alias("days_overdue"),
            "paid",
        )
    )


def rental_status(brides: DataFrame, rentals: DataFrame, today: dt.date) -> DataFrame:
    """Every rental's state: inconsistent, returned, overdue, out or waiting."""
    rows = distinct_rentals(rentals.select("rental_id", "bride_id", "dress_id", "taken_on", "returned_on"))
    dated = left_join_nullable(rows, brides.select("bride_id", "event_date"), "bride_id", spread_by="rental_id")
    taken, returned, event = F.col("taken_on"), F.col("returned_on"), F.col("event_date")
    status = (
        F.when(returned.isNotNull() & (taken.isNull() | (returned < taken)), F.lit("inconsistent"))
        .when(returned.isNotNull(), F.lit("returned"))
        .when(event <= F.lit(today - dt.timedelta(days=1)), F.lit("overdue"))
        .when(taken.isNotNull(), F.lit("out"))
        .otherwise(F.lit("waiting"))
    )
    return dated.select("rental_id", "bride_id", "dress_id", "event_date", "taken_on", "returned_on", status.alias("status"))


def return_lateness(brides: DataFrame, rentals: DataFrame, window_days: int = 7) -> DataFrame:
    """Per wedding year and month: returns, mean and worst days after the wedding, late returns."""
    back = (
        distinct_rentals(rentals.select("rental_id", "bride_id", "taken_on", "returned_on"))
        .where(F.col("returned_on").isNotNull() & F.col("taken_on").isNotNull() & (F.col("returned_on") >= F.col("taken_on")))
        .select("bride_id", "returned_on")
        .join(brides_with_event(brides), "bride_id")
        .withColumn("days_after", F.datediff("returned_on", "event_date"))
    )
    return back.groupBy(
        F.year("event_date").cast("int").alias("year"), F.month("event_date").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("returned"),
        F.avg("days_after").cast("double").alias("avg_days"),
        F.max("days_after").cast("int").alias("max_days"),
        F.count(F.when(F.col("days_after") > window_days, 1)).alias("late"),
    )


# DuckDB statements for the snapshot run (today 2026-06-16).
_DISTINCT_RENTALS = "(SELECT DISTINCT * FROM rentals)"

PICKUPS_DUE_SQL = f"""
SELECT b.bride_id, b.bride_name, b.bride_phone, r.dress_id, 'Pickup' AS action, r.paid
FROM {_DISTINCT_RENTALS} r JOIN brides b ON r.bride_id = b.bride_id
JOIN appointments a ON a.bride_id = b.bride_id
WHERE r.taken_on IS NULL AND a.turn_date = DATE '2026-06-16' AND a.turn_type = 'Pickup'
"""

OVERDUE_RETURNS_SQL = f"""
SELECT b.bride_id, b.bride_name, b.bride_phone, r.dress_id, 'Overdue Return' AS action, r.paid
FROM {_DISTINCT_RENTALS} r JOIN brides b ON r.bride_id = b.bride_id
WHERE r.returned_on IS NULL AND b.event_date <= DATE '2026-06-15'
"""

DAILY_MOVEMENTS_SQL = f"SELECT * FROM ({PICKUPS_DUE_SQL}) UNION SELECT * FROM ({OVERDUE_RETURNS_SQL})"

DAILY_MOVEMENTS_BACKFILL_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-06-01', DATE '2026-06-16', INTERVAL 1 DAY) t(d))
SELECT a.turn_date AS day, b.bride_id, b.bride_name, b.bride_phone, r.dress_id, 'Pickup' AS action, r.paid
FROM {_DISTINCT_RENTALS} r JOIN brides b ON r.bride_id = b.bride_id
JOIN appointments a ON a.bride_id = b.bride_id
WHERE r.taken_on IS NULL AND a.turn_type = 'Pickup' AND a.turn_date IN (SELECT day FROM days)
UNION
SELECT days.day, b.bride_id, b.bride_name, b.bride_phone, r.dress_id, 'Overdue Return' AS action, r.paid
FROM {_DISTINCT_RENTALS} r JOIN brides b ON r.bride_id = b.bride_id JOIN days ON b.event_date <= days.day - 1
WHERE r.returned_on IS NULL
"""

OVERDUE_UNPAID_RENTALS_SQL = f"""
SELECT r.rental_id, r.bride_id, b.bride_phone, r.dress_id, b.event_date,
  CAST(DATE '2026-06-16' - b.event_date AS INTEGER) AS days_overdue, r.paid
FROM {_DISTINCT_RENTALS} r JOIN brides b ON r.bride_id = b.bride_id
WHERE r.returned_on IS NULL AND b.event_date <= DATE '2026-06-15' AND (r.paid IS NULL OR NOT r.paid)
"""

RENTAL_STATUS_SQL = f"""
SELECT r.rental_id, r.bride_id, r.dress_id, b.event_date, r.taken_on, r.returned_on,
  CASE WHEN r.returned_on IS NOT NULL AND (r.taken_on IS NULL OR r.returned_on < r.taken_on) THEN 'inconsistent'
       WHEN r.returned_on IS NOT NULL THEN 'returned'
       WHEN b.event_date <= DATE '2026-06-15' THEN 'overdue'
       WHEN r.taken_on IS NOT NULL THEN 'out'
       ELSE 'waiting' END AS status
FROM {_DISTINCT_RENTALS} r LEFT JOIN brides b ON r.bride_id = b.bride_id
"""

RETURN_LATENESS_SQL = f"""
WITH k AS (
  SELECT b.event_date, CAST(r.returned_on - b.event_date AS INTEGER) AS days_after
  FROM {_DISTINCT_RENTALS} r JOIN brides b ON r.bride_id = b.bride_id
  WHERE r.returned_on IS NOT NULL AND r.taken_on IS NOT NULL AND r.returned_on >= r.taken_on
    AND b.event_date IS NOT NULL
)
SELECT CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
  count(*) AS returned, avg(days_after) AS avg_days, max(days_after) AS max_days,
  count(*) FILTER (WHERE days_after > 7) AS late
FROM k GROUP BY 1, 2
"""
