"""Alerts for brides who had a pickup appointment but didn't collect the dress that day.

Two feeds decide that: changes of the calendar and dresses handed over. Rows may arrive
late, so a day is judged once both feeds have moved well past it. Until then their rows
are logged. Judging sums up what was logged and keeps only what later days can need:
changes to their slots, and the first time each waiting dress was taken.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.rules import PICKUP
from atelier.plans.booking import SLOT_KEY
from atelier.plans.common import distinct_rentals
from atelier.streaming.changes import TAKE, calendar_after
from atelier.streaming.feeds import feed_schema, read_batch, read_batches, read_feeds, rows_of, run_until_caught_up, write_batch

FEEDS = ("appointment_changes", "rental_events")
ALERTS = T.StructType(
    [
        T.StructField("studio_id", T.LongType()),
        T.StructField("turn_date", T.DateType()),
        T.StructField("turn_minute", T.IntegerType()),
        T.StructField("bride_id", T.LongType()),
        T.StructField("waiting", T.LongType()),
    ]
)
# After each batch: the newest time in either feed, the first day not judged yet, and the
# batch that last summed up the log.
PROGRESS = "changed_at timestamp_ntz, happened_at timestamp_ntz, open_from date, summed_up int"


def pickup_no_shows(slots: DataFrame, rentals: DataFrame, takes: DataFrame) -> DataFrame:
    """Pickup appointments whose bride has dresses that nobody had taken by the end of that day, with their number."""
    booked = slots.where((F.col("turn_type") == PICKUP) & F.col("bride_id").isNotNull()).select(*SLOT_KEY, "bride_id")
    first = takes.groupBy("rental_id").agg(F.to_date(F.min("happened_at")).alias("_taken"))
    waiting = distinct_rentals(rentals.select("rental_id", "bride_id", "taken_on")).where(F.col("taken_on").isNull()).join(first, "rental_id", "left")
    missed = booked.join(waiting, "bride_id").where(F.col("_taken").isNull() | (F.col("_taken") > F.col("turn_date")))
    return missed.groupBy(*SLOT_KEY, "bride_id").agg(F.count(F.lit(1)).alias("waiting"))


def _summed_up(logged: DataFrame) -> DataFrame:
    """The latest change of every slot and the first handover of every rental."""
    change, event = F.col("appointment_changes"), F.col("rental_events")
    changes = logged.where(change.isNotNull()).groupBy(*[change[c].alias(c) for c in SLOT_KEY])
    events = logged.where(event.isNotNull()).groupBy(event["rental_id"].alias("rental_id"))
    latest = changes.agg(F.max_by(change, F.struct(change["changed_at"], change["change_id"])).alias("appointment_changes"))
    first = events.agg(F.min_by(event, event["happened_at"]).alias("rental_events"))
    return latest.select("appointment_changes").unionByName(first.select("rental_events"), allowMissingColumns=True)


def stream_pickup_no_shows(
    spark: SparkSession,
    feeds: dict[str, tuple[str, str]],
    appointments: DataFrame,
    rentals: DataFrame,
    first_day: dt.date,
    out: str,
    checkpoint: str,
    *,
    patience_days: int = 3,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Write one alert per missed pickup from ``first_day`` on; returns all alerts written.

    ``feeds`` names the ``(folder, glob)`` of ``appointment_changes`` and ``rental_events``.
    A day is judged when both feeds hold something more than ``patience_days`` newer than
    its end; what arrives for it afterwards is ignored. A slot counts as it stood at its start.
    """
    log, open_rows, alerts, progress = (f"{out}/{name}" for name in ("received", "open", "alerts", "progress"))
    change, event = F.col("appointment_changes"), F.col("rental_events")
    start = F.col("appointment_changes.turn_date").cast("timestamp_ntz") + F.make_dt_interval(mins=change["turn_minute"])
    feed_type = feed_schema(*FEEDS)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        if read_batch(spark_, progress, batch_id, T.StructType.fromDDL(PROGRESS)) is not None:
            return
        before = read_batch(spark_, progress, batch_id - 1, T.StructType.fromDDL(PROGRESS))
        *newest, open_from, summed_up = (None, None, first_day, -1) if before is None else before.first()
        in_time = (change["turn_date"] >= F.lit(open_from)) & (change["changed_at"] <= start)
        write_batch(batch.where(in_time | (event["action"] == TAKE)), log, batch_id)
        arrived = batch.agg(F.max(change["changed_at"]), F.max(event["happened_at"])).first()
        newest = [max(filter(None, times), default=None) for times in zip(newest, arrived)]

        # Days before this one ended more than the patience before the newest row of either feed.
        next_open = (min(newest) - dt.timedelta(days=patience_days, microseconds=1)).date() if all(newest) else open_from
        if next_open > open_from:
            logged = read_batches(spark_, log, feed_type).where(F.col("batch").between(summed_up + 1, batch_id)).drop("batch")
            kept = read_batch(spark_, open_rows, summed_up, T.StructType(feed_type.fields[:-1]))
            pending = _summed_up(logged if kept is None else logged.unionByName(kept)).persist()
            judged = appointments.where((F.col("turn_date") >= F.lit(open_from)) & (F.col("turn_date") < F.lit(next_open)))
            slots = calendar_after(judged, rows_of(pending, "appointment_changes"))
            write_batch(pickup_no_shows(slots, rentals, rows_of(pending, "rental_events")), alerts, batch_id)
            write_batch(pending.where(event.isNotNull() | (change["turn_date"] >= F.lit(next_open))), open_rows, batch_id)
            pending.unpersist()
            open_from, summed_up = next_open, batch_id
        write_batch(spark_.createDataFrame([(*newest, open_from, summed_up)], PROGRESS), progress, batch_id)

    feed = read_feeds(spark, {table: feeds[table] for table in FEEDS}, max_files_per_batch=max_files_per_batch)
    run_until_caught_up(feed.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint))
    return read_batches(spark, alerts, ALERTS)


# DuckDB statement computing the same alerts once both feeds are read (first day 2026-06-16).
PICKUP_NO_SHOWS_SQL = """
WITH latest AS (
  SELECT * FROM appointment_changes WHERE changed_at <= turn_date + to_minutes(turn_minute)
  QUALIFY row_number() OVER (PARTITION BY studio_id, turn_date, turn_minute ORDER BY changed_at DESC, change_id DESC) = 1
), slots AS (
  SELECT a.studio_id, a.turn_date, a.turn_minute,
    CASE WHEN l.change_id IS NULL THEN a.bride_id ELSE l.bride_id END AS bride_id,
    CASE WHEN l.change_id IS NULL THEN a.turn_type ELSE l.turn_type END AS turn_type
  FROM appointments a LEFT JOIN latest l ON l.studio_id = a.studio_id AND l.turn_date = a.turn_date AND l.turn_minute = a.turn_minute
  WHERE a.turn_date >= DATE '2026-06-16' AND a.turn_date + INTERVAL 4 DAY < least(
    (SELECT max(changed_at) FROM appointment_changes), (SELECT max(happened_at) FROM rental_events))
), taken AS (SELECT rental_id, CAST(min(happened_at) AS DATE) AS taken FROM rental_events WHERE action = 'Take' GROUP BY rental_id)
SELECT s.studio_id, s.turn_date, s.turn_minute, s.bride_id, count(DISTINCT r.rental_id) AS waiting
FROM slots s JOIN rentals r ON r.bride_id = s.bride_id LEFT JOIN taken t ON t.rental_id = r.rental_id
WHERE s.turn_type = 'Pickup' AND r.taken_on IS NULL AND (t.taken IS NULL OR t.taken > s.turn_date)
GROUP BY s.studio_id, s.turn_date, s.turn_minute, s.bride_id
"""
