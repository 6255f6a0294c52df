"""The floor manager's list of pickups and overdue returns, kept live during the day.

It follows three feeds: new bookings, changes of the calendar, and dresses handed over.
Each micro-batch notes which brides it touches, recomputes their rows of the list from
everything received so far, and writes them under ``batch=N`` together with the touched
bride ids. The live list takes, for each bride, the rows of the latest batch that touched
her; a bride whose rows all disappeared is touched with no rows and so drops out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.rules import as_date
from atelier.plans.booking import SLOT_KEY
from atelier.plans.movements import MOVEMENT_COLUMNS, daily_movements
from atelier.streaming.changes import calendar_after, rentals_after
from atelier.streaming.feeds import feed_schema, read_batch, read_batches, read_feeds, rows_of, run_until_caught_up, write_batch

LIST_SCHEMA = T.StructType(
    [
        T.StructField("bride_id", T.LongType()),
        T.StructField("bride_name", T.StringType()),
        T.StructField("bride_phone", T.StringType()),
        T.StructField("dress_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("paid", T.BooleanType()),
        T.StructField("batch", T.IntegerType()),
    ]
)
TOUCHED_SCHEMA = T.StructType([T.StructField("bride_id", T.LongType()), T.StructField("batch", T.IntegerType())])
FEEDS = ("rentals", "appointment_changes", "rental_events")


def live_list(spark: SparkSession, out: str) -> DataFrame:
    """The current list: each bride's rows from the latest batch that touched her."""
    latest = read_batches(spark, f"{out}/touched", TOUCHED_SCHEMA).groupBy("bride_id").agg(F.max("batch").alias("batch"))
    rows = read_batches(spark, f"{out}/list", LIST_SCHEMA)
    return rows.join(latest, ["bride_id", "batch"]).select(*MOVEMENT_COLUMNS)


def touched_brides(batch: DataFrame, bookings: DataFrame, slots: DataFrame, changes: DataFrame) -> DataFrame:
    """Every bride whose rows ``batch`` may change: who books, collects or returns, or has ever held a changed slot."""
    changed = rows_of(batch, "appointment_changes").select(*SLOT_KEY).distinct()
    holders = slots.select(*SLOT_KEY, "bride_id").unionByName(changes.select(*SLOT_KEY, "bride_id")).join(changed, SLOT_KEY, "left_semi")
    served = bookings.join(rows_of(batch, "rental_events").select("rental_id"), "rental_id", "left_semi")
    brides = rows_of(batch, "rentals").select("bride_id").unionByName(holders.select("bride_id")).unionByName(served.select("bride_id"))
    return brides.where(F.col("bride_id").isNotNull()).distinct()


def stream_daily_movements(
    spark: SparkSession,
    feeds: dict[str, tuple[str, str]],
    brides: DataFrame,
    appointments: DataFrame,
    as_of: dt.date | dt.datetime,
    out: str,
    checkpoint: str,
    *,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the list for the day of ``as_of`` current; returns the live list.

    ``feeds`` names the ``(folder, glob)`` of ``rentals``, ``appointment_changes`` and
    ``rental_events``. Rows may come late, repeatedly and in any order.
    """
    today = as_date(as_of)
    log_out, list_out, touched_out = f"{out}/received", f"{out}/list", f"{out}/touched"
    slots = appointments.where(F.col("turn_date") == F.lit(today))

    def run(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        change = F.col("appointment_changes")
        write_batch(batch.where(change.isNull() | (change["turn_date"] == F.lit(today))), log_out, batch_id)
        received = read_batches(spark_, log_out, feed_schema(*FEEDS)).where(F.col("batch") <= batch_id)
        bookings, changes, events = (rows_of(received, table) for table in FEEDS)
        write_batch(touched_brides(received.where(F.col("batch") == batch_id), bookings, slots, changes), touched_out, batch_id)
        touched = read_batch(spark_, touched_out, batch_id, TOUCHED_SCHEMA).select("bride_id")
        rentals = rentals_after(bookings.join(touched, "bride_id", "left_semi"), events)
        rows = daily_movements(brides.join(touched, "bride_id", "left_semi"), rentals, calendar_after(slots, changes), today)
        write_batch(rows, list_out, batch_id)

    feed = read_feeds(spark, {table: feeds[table] for table in FEEDS}, max_files_per_batch=max_files_per_batch)
    run_until_caught_up(feed.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint))
    return live_list(spark, out)
