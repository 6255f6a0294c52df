"""Booking pickups as brides register, instead of in a nightly batch.

The calendar is kept as the stored appointments plus a change log: every
micro-batch appends the slots it booked or generated under ``batch=N``. The
current calendar is the latest version of each slot (one small window per
slot key), rebuilt only for the studios of the brides in the batch, so a batch
never rewrites or rescans the whole chain's calendar and a replayed batch
rewrites only its own change folder. New slot ids come from one base taken
when the stream starts; they encode the slot, so slots generated by different
batches never share an id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.rules import as_date
from atelier.operators.slot_allocation import fresh_id_base
from atelier.plans.booking import SLOT_KEY, book_requests, calendar_changes, pickup_requests
from atelier.plans.calendar import APPOINTMENT_COLUMNS
from atelier.sources.schemas import APPOINTMENTS, BRIDES
from atelier.streaming.feeds import read_batches, read_feed, run_until_caught_up, write_batch

BOOKING_SCHEMA = T.StructType(
    [
        T.StructField("bride_id", T.LongType()),
        T.StructField("studio_id", T.LongType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("turn_date", T.DateType()),
        T.StructField("turn_minute", T.IntegerType()),
    ]
)
CHANGE_SCHEMA = T.StructType([*APPOINTMENTS.fields, T.StructField("batch", T.IntegerType())])


def current_calendar(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored calendar with every logged change applied (latest batch wins per slot)."""
    versions = base.select(*APPOINTMENT_COLUMNS, F.lit(-1).alias("batch")).unionByName(
        changes.select(*APPOINTMENT_COLUMNS, F.col("batch").cast("int"))
    )
    newest = Window.partitionBy(*SLOT_KEY).orderBy(F.desc("batch"))
    return versions.withColumn("_v", F.row_number().over(newest)).where(F.col("_v") == 1).select(*APPOINTMENT_COLUMNS)


def stream_pickup_booking(
    spark: SparkSession,
    feed_folder: str,
    appointments: DataFrame,
    as_of: dt.date | dt.datetime,
    out: str,
    checkpoint: str,
    *,
    glob: str = "*.parquet",
    lead_days: int = 7,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Book newly registered brides whose target is on or after ``as_of``; returns all bookings."""
    today = as_date(as_of)
    changes_out, bookings_out = f"{out}/changes", f"{out}/bookings"
    id_base = fresh_id_base(appointments)

    def run(brides: DataFrame, batch_id: int) -> None:
        spark_ = brides.sparkSession
        brides = brides.persist()
        studios = brides.select("studio_id").distinct()
        earlier = read_batches(spark_, changes_out, CHANGE_SCHEMA).where(F.col("batch") < batch_id)
        calendar = current_calendar(
            appointments.join(studios, "studio_id", "left_semi"), earlier.join(studios, "studio_id", "left_semi")
        ).persist()
        # A pickup held at any studio counts, so the check reads every calendar's holders.
        held = appointments.select("bride_id", "turn_type").unionByName(earlier.select("bride_id", "turn_type"))
        requests = pickup_requests(brides, held, lead_days).where(F.col("target_date") >= F.lit(today))
        booked, start = book_requests(requests, calendar, today)
        booked = booked.persist()
        write_batch(booked.select(*BOOKING_SCHEMA.fieldNames()), bookings_out, batch_id)
        write_batch(calendar_changes(calendar, booked, start, max(id_base, fresh_id_base(earlier))), changes_out, batch_id)
        booked.unpersist()
        calendar.unpersist()
        brides.unpersist()

    feed = read_feed(spark, feed_folder, BRIDES, glob=glob, max_files_per_batch=max_files_per_batch)
    run_until_caught_up(
        feed.dropDuplicates(["bride_id"]).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    )
    return read_batches(spark, bookings_out, BOOKING_SCHEMA)


def calendar_after_stream(spark: SparkSession, appointments: DataFrame, out: str) -> DataFrame:
    """The calendar with every booking the stream has made so far."""
    return current_calendar(appointments, read_batches(spark, f"{out}/changes", CHANGE_SCHEMA))
