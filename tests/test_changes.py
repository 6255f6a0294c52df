"""Tables kept current from feeds of changes, and merged registrations."""

from __future__ import annotations

import uuid

import pyarrow.parquet as pq

from atelier import jobs
from atelier.plans import registrations
from atelier.sources.schemas import APPOINTMENT_CHANGES, RENTAL_EVENTS
from atelier.sources.tables import Salon, table_path
from atelier.streaming import changes
from atelier.streaming.feeds import read_batches
from tests.conftest import data_dir
from tests.oracle import assert_same
from tests.test_streaming import _deliver, _feed_parts


def test_handovers_in_any_order_with_a_restart(spark, scratch):
    folder = data_dir("odd")
    pieces = _feed_parts(table_path(folder, "rental_events"), 3, None)[::-1]
    root = f"{scratch}/{uuid.uuid4().hex}"
    # Made up for the test: an action that doesn't exist, and a rental that doesn't.
    stranger = pieces[0].slice(0, 2).to_pylist()
    stranger[0] |= {"event_id": -1, "action": "take"}
    stranger[1] |= {"event_id": -2, "rental_id": -5}
    odd = type(pieces[0]).from_pylist(stranger, schema=pieces[0].schema)
    rentals = Salon(spark, folder).rentals
    run = lambda: changes.stream_rental_handovers(spark, f"{root}/feed", rentals, f"{root}/out", f"{root}/ckpt", max_files_per_batch=1)
    _deliver(f"{root}/feed", [pieces[0], odd])
    run()
    _deliver(f"{root}/feed", [odd, *pieces[1:]], start=2)
    assert_same(run(), changes.RENTAL_HANDOVERS_SQL, folder)
    assert_same(run(), changes.RENTAL_HANDOVERS_SQL, folder)
    rejected = [r.event_id for r in read_batches(spark, f"{root}/out/rejected", RENTAL_EVENTS).collect()]
    assert {-1, -2} <= set(rejected) and len(rejected) == len(set(rejected))


def test_calendar_changes_over_several_batches(spark, scratch):
    folder = data_dir("odd")
    root = f"{scratch}/{uuid.uuid4().hex}"
    _deliver(f"{root}/feed", _feed_parts(table_path(folder, "appointment_changes"), 3, None)[::-1])
    now = changes.stream_calendar_changes(spark, f"{root}/feed", Salon(spark, folder).appointments, f"{root}/out", f"{root}/ckpt", max_files_per_batch=1)
    assert_same(now, changes.CALENDAR_CHANGES_SQL, folder)
    applied = read_batches(spark, f"{root}/out/changes", APPOINTMENT_CHANGES).count() + read_batches(spark, f"{root}/out/rejected", APPOINTMENT_CHANGES).count()
    assert applied == len(set(pq.read_table(table_path(folder, "appointment_changes"), columns=["change_id"]).column(0).to_pylist()))


def test_merging_again_changes_nothing(spark, scratch):
    folder, out = data_dir("odd"), f"{scratch}/{uuid.uuid4().hex}"
    jobs.merge_bride_registrations(spark, folder, out)
    assert spark.read.parquet(f"{out}/folded_brides.parquet").count() > 0
    before, after = Salon(spark, folder), Salon(spark, out)
    for name in ("rentals", "alterations", "alteration_requests", "appointments"):
        assert before.table(name).count() == after.table(name).count()
    assert registrations.folded_brides(after.brides).isEmpty()
