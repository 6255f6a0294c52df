"""Streams over several micro-batches equal the batch jobs, and restarts change nothing."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from atelier import jobs
from atelier.plans import routing
from atelier.sources.tables import Salon, table_path
from atelier.streaming import intake
from atelier.streaming.feeds import read_batches
from tests.conftest import data_dir


def _feed_parts(source: str, parts: int, key: str | None) -> list[pa.Table]:
    """A table cut into ``parts`` pieces in key order (or as stored), the last one repeating rows of the first."""
    table = pq.read_table(source)
    if key:
        table = table.take(pc.sort_indices(table, sort_keys=[(key, "ascending")]))
    size = -(-table.num_rows // parts)
    pieces = [table.slice(i * size, size) for i in range(parts)]
    pieces[-1] = pa.concat_tables([pieces[-1], table.slice(0, 5)])
    return pieces


def _deliver(folder: str, pieces: list[pa.Table], start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, piece in enumerate(pieces, start):
        pq.write_table(piece, os.path.join(folder, f"part-{i:03d}.parquet"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_assignment_stream_over_batches_and_restart(spark, scratch):
    s = Salon(spark, data_dir("sf0.001"))
    root = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    feed = os.path.join(root, "feed")
    pieces = _feed_parts(table_path(data_dir("sf0.001"), "alteration_requests"), 4, "fix_id")
    _deliver(feed, pieces[:-1])
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    intake.stream_assign_alterations(spark, feed, s.alterations, s.seamstresses, out, ckpt, max_files_per_batch=1)
    _deliver(feed, pieces[-1:], start=len(pieces) - 1)  # the last file arrives after a restart
    got = intake.stream_assign_alterations(spark, feed, s.alterations, s.seamstresses, out, ckpt, max_files_per_batch=1)
    expected = routing.assign_alterations(s.alteration_requests, s.alterations, s.seamstresses)
    assert _rows(got) == _rows(expected)
    after = routing.workload_after_assignment(s.seamstresses, s.alterations, expected).where("after > 0").select("seamstress_id", "after")
    known = intake.current_loads(spark, out).join(s.seamstresses, "seamstress_id", "left_semi")
    assert _rows(known) == _rows(after)
    # Requests arrive in order here, so a batch writes its own and no earlier ones.
    sizes = {r["batch"]: r["count"] for r in intake._logged(spark, out).groupBy("batch").count().collect()}
    assert sum(sizes.values()) == expected.count() and max(sizes.values()) <= pieces[0].num_rows
    again = intake.stream_assign_alterations(spark, feed, s.alterations, s.seamstresses, out, ckpt, max_files_per_batch=1)
    assert _rows(again) == _rows(expected)
    schema = "fix_id long, description string, reason string"
    rejected = read_batches(spark, os.path.join(out, "rejected"), spark.createDataFrame([], schema).schema)
    assert _rows(rejected) == _rows(routing.rejected_requests(s.alteration_requests))


def test_assignment_stream_in_any_arrival_order(spark, scratch):
    folder = data_dir("odd")
    root = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    feed = os.path.join(root, "feed")
    _deliver(feed, _feed_parts(table_path(folder, "alteration_requests"), 3, None))
    s = Salon(spark, folder)
    got = intake.stream_assign_alterations(
        spark, feed, s.alterations, s.seamstresses, os.path.join(root, "out"), os.path.join(root, "ckpt"), max_files_per_batch=1
    )
    assert _rows(got) == _rows(routing.assign_alterations(s.alteration_requests, s.alterations, s.seamstresses))


def test_stream_job_continues_in_its_folder(spark, scratch):
    root = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    first = _rows(jobs.stream_assign_alterations(spark, data_dir("sf0.001"), root))
    assert _rows(jobs.stream_assign_alterations(spark, data_dir("sf0.001"), root)) == first


def test_counts_and_late_alerts_over_batches(spark, scratch):
    s = Salon(spark, data_dir("odd"))
    root = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    feed = os.path.join(root, "feed")
    _deliver(feed, _feed_parts(table_path(data_dir("odd"), "alteration_requests"), 3, "received_at"))
    counts = intake.stream_intake_daily_counts(
        spark, feed, os.path.join(root, "counts"), os.path.join(root, "c1"), max_files_per_batch=1
    )
    assert _rows(counts) == _rows(intake.intake_daily_counts(s.alteration_requests))
    late = intake.stream_late_requests(
        spark, feed, os.path.join(root, "late"), os.path.join(root, "c2"), max_files_per_batch=1
    )
    assert _rows(late) == _rows(routing.late_requests(s.alteration_requests))


def test_booking_revenue_and_floor_streams_equal_batch_jobs(spark, scratch):
    import datetime as dt

    from atelier.plans import booking, revenue
    from atelier.streaming import booking as booking_stream
    from atelier.streaming import revenue as revenue_stream

    folder = data_dir("odd")
    s = Salon(spark, folder)
    as_of = dt.datetime(2026, 6, 16, 10)
    root = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")

    brides_feed = os.path.join(root, "brides")
    _deliver(brides_feed, _feed_parts(table_path(folder, "brides"), 2, "registered_at"))
    booked = booking_stream.stream_pickup_booking(
        spark, brides_feed, s.appointments, as_of, os.path.join(root, "b"), os.path.join(root, "cb"), max_files_per_batch=1
    )
    expected, _ = booking.book_all_pickups(s.brides, s.appointments, as_of)
    assert _rows(booked) == _rows(expected)

    rentals_feed = os.path.join(root, "rentals")
    _deliver(rentals_feed, _feed_parts(table_path(folder, "rentals"), 3, "booked_at"))
    totals = revenue_stream.stream_rental_revenue(
        spark, rentals_feed, s.dresses, s.brides, os.path.join(root, "r"), os.path.join(root, "cr"), max_files_per_batch=1
    )
    assert _rows(totals) == _rows(revenue.revenue_by_year_month(s.rentals, s.dresses, s.brides))
