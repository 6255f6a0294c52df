"""Stored tables kept current from feeds of changes.

A feed's changes are logged once each, apart from those that fit no stored row.
The current table is the stored one with the latest change of every row applied.
Latest goes by the change's own time, so neither the order of arrival nor the cut
into batches matters. Every run that finds new changes writes the current table
anew, next to the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.plans.booking import SLOT_KEY
from atelier.plans.calendar import APPOINTMENT_COLUMNS
from atelier.plans.common import distinct_rentals
from atelier.sources.commits import committed
from atelier.sources.schemas import APPOINTMENT_CHANGES, APPOINTMENTS, RENTAL_EVENTS, RENTALS
from atelier.streaming.feeds import read_batch, read_batches, read_feed, run_until_caught_up, write_batch

TAKE, RETURN = "Take", "Return"


def log_changes(feed: DataFrame, change_id: str, keys: DataFrame, out: str, checkpoint: str, allowed: Column | None = None) -> None:
    """Log each change of ``feed`` once, under ``changes`` or ``rejected``.

    A change is rejected when its row isn't among ``keys`` or ``allowed`` isn't true.
    """
    fits = F.lit(True) if allowed is None else F.coalesce(allowed, F.lit(False))

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        unknown = batch.where(fits).join(keys, keys.columns, "left_anti")
        write_batch(batch.where(~fits).unionByName(unknown.select(batch.columns)), f"{out}/rejected", batch_id)
        write_batch(batch.where(fits).join(keys, keys.columns, "left_semi").select(batch.columns), f"{out}/changes", batch_id)
        batch.unpersist()

    run_until_caught_up(feed.dropDuplicates([change_id]).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint))


def _publish(spark: SparkSession, current: DataFrame, out: str, schema: T.StructType) -> DataFrame:
    """Write ``current`` as the table after the last logged batch, unless that was done before."""
    done = committed(spark, f"{out}/changes", ["batch"])
    last = -1 if done is None else done.agg(F.max("batch")).first()[0]
    write_batch(current, f"{out}/current", last)
    return read_batch(spark, f"{out}/current", last, schema)


def rentals_after(rentals: DataFrame, events: DataFrame) -> DataFrame:
    """One row per rental, with the days of its latest ``Take`` and ``Return`` in ``events``."""
    latest = events.groupBy("rental_id").agg(
        *[F.to_date(F.max(F.when(F.col("action") == action, F.col("happened_at")))).alias(name) for action, name in ((TAKE, "_taken"), (RETURN, "_returned"))]
    )
    changed = {"taken_on": F.coalesce("_taken", "taken_on"), "returned_on": F.coalesce("_returned", "returned_on")}
    return distinct_rentals(rentals).join(latest, "rental_id", "left").select([changed.get(c, F.col(c)).alias(c) for c in RENTALS.fieldNames()])


def calendar_after(appointments: DataFrame, changes: DataFrame) -> DataFrame:
    """Every slot of ``appointments`` holding what its latest change says, nothing included."""
    latest = changes.groupBy(*SLOT_KEY).agg(F.max_by(F.struct("bride_id", "turn_type"), F.struct("changed_at", "change_id")).alias("_now"), F.lit(True).alias("_changed"))
    changed = {c: F.when(F.col("_changed"), F.col(f"_now.{c}")).otherwise(F.col(c)) for c in ("bride_id", "turn_type")}
    return appointments.join(latest, SLOT_KEY, "left").select([changed.get(c, F.col(c)).alias(c) for c in APPOINTMENT_COLUMNS])


def stream_rental_handovers(
    spark: SparkSession, feed_folder: str, rentals: DataFrame, out: str, checkpoint: str, *, glob: str = "*.parquet", max_files_per_batch: int | None = None
) -> DataFrame:
    """Apply dresses taken and returned to the rentals; returns the current rentals table as written."""
    feed = read_feed(spark, feed_folder, RENTAL_EVENTS, glob=glob, max_files_per_batch=max_files_per_batch)
    log_changes(feed, "event_id", rentals.select("rental_id"), out, checkpoint, F.col("action").isin(TAKE, RETURN))
    return _publish(spark, rentals_after(rentals, read_batches(spark, f"{out}/changes", RENTAL_EVENTS)), out, RENTALS)


def stream_calendar_changes(
    spark: SparkSession, feed_folder: str, appointments: DataFrame, out: str, checkpoint: str, *, glob: str = "*.parquet", max_files_per_batch: int | None = None
) -> DataFrame:
    """Apply slots booked, moved and freed to the calendar; returns the current calendar as written."""
    feed = read_feed(spark, feed_folder, APPOINTMENT_CHANGES, glob=glob, max_files_per_batch=max_files_per_batch)
    log_changes(feed, "change_id", appointments.select(*SLOT_KEY), out, checkpoint)
    return _publish(spark, calendar_after(appointments, read_batches(spark, f"{out}/changes", APPOINTMENT_CHANGES)), out, APPOINTMENTS)


# DuckDB statements computing the same tables once the whole feeds are read.
RENTAL_HANDOVERS_SQL = """
WITH latest AS (
  SELECT rental_id, max(happened_at) FILTER (WHERE action = 'Take') AS taken, max(happened_at) FILTER (WHERE action = 'Return') AS returned
  FROM rental_events GROUP BY rental_id
)
SELECT DISTINCT r.rental_id, r.bride_id, r.dress_id, r.paid, coalesce(CAST(l.taken AS DATE), r.taken_on) AS taken_on,
  coalesce(CAST(l.returned AS DATE), r.returned_on) AS returned_on, r.booked_at
FROM rentals r LEFT JOIN latest l ON l.rental_id = r.rental_id
"""

CALENDAR_CHANGES_SQL = """
WITH latest AS (
  SELECT * FROM appointment_changes
  QUALIFY row_number() OVER (PARTITION BY studio_id, turn_date, turn_minute ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT a.turn_id, a.studio_id, a.turn_date, a.turn_minute,
  CASE WHEN l.change_id IS NULL THEN a.bride_id ELSE l.bride_id END AS bride_id,
  CASE WHEN l.change_id IS NULL THEN a.turn_type ELSE l.turn_type END AS turn_type
FROM appointments a LEFT JOIN latest l
  ON l.studio_id = a.studio_id AND l.turn_date = a.turn_date AND l.turn_minute = a.turn_minute
"""
