"""The nightly run gives the figures of its steps, and finds nobody to book the second time."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from atelier import jobs
from atelier.plans import booking, movements, routing
from atelier.plans.settings import SNAPSHOT_RUN
from atelier.sources.schemas import APPOINTMENTS
from atelier.sources.tables import Salon
from tests.conftest import data_dir


def test_nightly_run(spark, scratch):
    folder, out, run = data_dir("odd"), f"{scratch}/{uuid.uuid4().hex}", SNAPSHOT_RUN
    s = Salon(spark, folder)
    rows = [r.asDict() for r in jobs.nightly_studio_run(spark, folder, out=out).collect()]
    calendar = spark.read.schema(APPOINTMENTS).parquet(f"{out}/calendar")
    total = {name: sum(r[name] for r in rows) for name in rows[0] if name not in ("studio_id", "calendar_end")}
    known = s.brides.select("bride_id")
    listed = movements.daily_movements(s.brides, s.rentals, calendar, run.today)
    assert len({r["studio_id"] for r in rows}) == len(rows)
    assert total["pickups_booked"] == spark.read.parquet(f"{out}/bookings").count() > 0
    assert total["pickups_today"] + total["overdue"] == listed.count()
    rejected = routing.rejected_requests(s.alteration_requests).select("fix_id").join(s.alteration_requests.select("fix_id", "bride_id").distinct(), "fix_id")
    assert total["fixes_rejected"] == rejected.join(known, "bride_id").count()
    assigned = spark.read.parquet(f"{out}/fixes/assigned").where(F.col("seamstress_id").isNotNull())
    assert total["fixes_assigned"] == assigned.join(known, "bride_id").count()
    assert booking.upcoming_requests(s.brides, calendar, run.as_of).isEmpty()
