"""Declared schemas, snapshots, ingestion reruns and the restartable backfill."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from atelier.plans import movements
from atelier.sources import ingest
from atelier.sources.snapshots import save_snapshot
from atelier.sources.tables import Salon, SchemaMismatch, read_table
from tests.conftest import data_dir


def test_wrong_type_is_rejected(spark, scratch):
    folder = os.path.join(scratch, f"bad-{uuid.uuid4().hex}")
    os.makedirs(folder)
    pq.write_table(pa.table({"dress_id": pa.array([1], pa.int32()), "category_id": pa.array([1], pa.int32())}),
                   os.path.join(folder, "dresses.parquet"))
    with pytest.raises(SchemaMismatch, match="dress_id"):
        read_table(spark, folder, "dresses")


def test_snapshot_never_overwrites_its_input(spark, scratch):
    path = os.path.join(scratch, f"snap-{uuid.uuid4().hex}")
    first = save_snapshot(spark.range(5), path)
    with pytest.raises(ValueError):
        save_snapshot(first.where("id > 1"), path)
    assert sorted(r.id for r in first.collect()) == [0, 1, 2, 3, 4]


def test_ingest_rerun_writes_the_same_tables(spark, scratch):
    s = Salon(spark, data_dir("odd"))
    root = os.path.join(scratch, f"ingest-{uuid.uuid4().hex}")
    one = sorted(map(tuple, ingest.ingest_rentals(s.rentals, s.dresses, f"{root}/c1", f"{root}/q1").collect()))
    two = sorted(map(tuple, ingest.ingest_rentals(s.rentals, s.dresses, f"{root}/c2", f"{root}/q2").collect()))
    assert one == two
    q1 = sorted(map(tuple, spark.read.parquet(f"{root}/q1").collect()), key=str)
    assert q1 == sorted(map(tuple, spark.read.parquet(f"{root}/q2").collect()), key=str)
    with pytest.raises(Exception):
        ingest.ingest_rentals(s.rentals, s.dresses, f"{root}/c1", f"{root}/q1")
    quarantined = len(q1)
    assert len(one) + quarantined == s.rentals.select("rental_id").distinct().count()


def test_backfill_computes_only_missing_days(spark, scratch):
    s = Salon(spark, data_dir("sf0.001"))
    out = os.path.join(scratch, f"backfill-{uuid.uuid4().hex}")
    first = movements.daily_movements_backfill(
        s.brides, s.rentals, s.appointments, dt.date(2026, 6, 1), dt.date(2026, 6, 5), out
    )
    before = {urlparse(f).path: os.path.getmtime(urlparse(f).path) for f in first.inputFiles()}
    assert before
    done = movements.written_days(spark, out)
    assert done == {dt.date(2026, 6, d) for d in range(1, 6)}
    whole = movements.daily_movements_backfill(
        s.brides, s.rentals, s.appointments, dt.date(2026, 6, 1), dt.date(2026, 6, 8), out
    )
    assert movements.written_days(spark, out) >= done
    for f, stamp in before.items():
        assert os.path.getmtime(f) == stamp
    expected = movements.movements_over_days(
        s.brides, s.rentals, s.appointments, [dt.date(2026, 6, d) for d in range(1, 9)]
    )
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, expected.collect()))


def test_snapshot_round_trip_is_exact(spark, scratch):
    import datetime as dt

    from atelier.plans.calendar import refresh_appointment_calendar
    from atelier.sources.schemas import APPOINTMENTS

    s = Salon(spark, data_dir("odd"))
    refreshed = refresh_appointment_calendar(s.appointments, dt.datetime(2026, 6, 16, 10))
    path = os.path.join(scratch, f"calendar-{uuid.uuid4().hex}")
    stored = save_snapshot(refreshed, path, APPOINTMENTS)
    assert stored.schema == APPOINTMENTS
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, refreshed.collect()), key=str)
