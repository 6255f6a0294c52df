"""The live floor list and the no-show alerts over several batches, out of order and with restarts."""

from __future__ import annotations

import uuid

import pyarrow.parquet as pq
import pytest

from atelier.plans.movements import daily_movements
from atelier.plans.settings import SNAPSHOT_RUN
from atelier.sources.tables import Salon, table_path
from atelier.streaming import movements, no_shows
from atelier.streaming.changes import calendar_after, rentals_after
from tests.conftest import data_dir
from tests.oracle import assert_same
from tests.test_streaming import _deliver, _feed_parts, _rows


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_floor_list_follows_bookings_calendar_and_handovers(spark, scratch, size):
    s, root = Salon(spark, data_dir(size)), f"{scratch}/{uuid.uuid4().hex}"
    pieces = {t: _feed_parts(table_path(data_dir(size), t), 2, None)[::-1] for t in movements.FEEDS}
    feeds = {t: (f"{root}/{t}", "*.parquet") for t in movements.FEEDS}
    run = lambda: movements.stream_daily_movements(spark, feeds, s.brides, s.appointments, SNAPSHOT_RUN.as_of, f"{root}/out", f"{root}/ckpt")
    for table, parts in pieces.items():
        # Handovers come before the bookings they belong to.
        _deliver(f"{root}/{table}", parts[: {"rentals": 1, "rental_events": 2}.get(table, 1)])
    run()
    for table, parts in pieces.items():
        _deliver(f"{root}/{table}", parts[1:], start=5)
    changes, events = s.table("appointment_changes"), s.table("rental_events")
    expected = daily_movements(s.brides, rentals_after(s.rentals, events), calendar_after(s.appointments, changes), SNAPSHOT_RUN.today)
    assert _rows(run()) == _rows(expected)
    assert _rows(expected) != _rows(daily_movements(s.brides, s.rentals, s.appointments, SNAPSHOT_RUN.today))


def test_no_shows_are_alerted_once_in_any_batches(spark, scratch):
    folder = data_dir("sf0.01")
    s, root = Salon(spark, folder), f"{scratch}/{uuid.uuid4().hex}"
    feeds = {t: (f"{root}/{t}", "*.parquet") for t in no_shows.FEEDS}
    run = lambda: no_shows.stream_pickup_no_shows(spark, feeds, s.appointments, s.rentals, SNAPSHOT_RUN.today, f"{root}/out", f"{root}/ckpt", max_files_per_batch=1)
    pieces = {t: _feed_parts(table_path(folder, t), 5, None) for t in feeds}
    for table, parts in pieces.items():
        _deliver(f"{root}/{table}", parts[:3])
    early = _rows(run())
    for table, parts in pieces.items():
        _deliver(f"{root}/{table}", parts[3:], start=3)
    found = run()
    assert_same(found, no_shows.PICKUP_NO_SHOWS_SQL, folder)
    assert found.count() > len(early) and set(early) <= set(_rows(found))
    assert_same(run(), no_shows.PICKUP_NO_SHOWS_SQL, folder)
    # What was kept for later days is no more than one row per slot and rental.
    last = max(r.summed_up for r in spark.read.parquet(f"{root}/out/progress/data").collect())
    kept = spark.read.parquet(f"{root}/out/open/data/batch={last}")
    assert 0 < kept.count() < sum(pq.read_metadata(table_path(folder, t)).num_rows for t in feeds)
