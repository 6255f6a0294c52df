"""Hand-made cases for dates, ids, names and restarts."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from atelier.functions.rules import name_key
from atelier.plans import booking, calendar, movements, routing
from atelier.streaming.intake import late_requests_stream
from tests.frames import frame

AS_OF = dt.datetime(2026, 6, 16, 10)
FAR = dt.date(9999, 12, 31)
LARGE, NEGATIVE = 2**62, -5


def _calendar(spark, *studios):
    return frame(spark, "appointments", [(i + 1, s, dt.date(2026, 6, 18), 510, None, None) for i, s in enumerate(studios)])


def _bride(bride_id, event, studio):
    return (bride_id, "Dana", "555-0000001", event, studio, dt.datetime(2026, 1, 1))


def test_booking_far_dates_and_any_studio_id(spark):
    brides = frame(spark, "brides", [_bride(1, FAR, 7), _bride(2, dt.date(2026, 7, 1), LARGE), _bride(3, dt.date(2026, 7, 1), NEGATIVE)])
    slots = _calendar(spark, 7, LARGE, NEGATIVE)
    booked, _ = booking.book_all_pickups(brides.where("bride_id > 1"), slots, AS_OF)
    assert {r["bride_id"]: r["turn_date"] for r in booked.collect()} == {2: dt.date(2026, 6, 24), 3: dt.date(2026, 6, 24)}
    far, _ = booking.book_pickup(brides, slots, AS_OF)
    row = far.first()
    assert (row["bride_id"], row["turn_date"], row["generated"]) == (1, dt.date(9999, 12, 26), True)
    everything, _ = booking.book_all_pickups(brides, slots, AS_OF)
    assert everything.where("turn_date IS NOT NULL").count() == 3


def test_new_slot_ids_are_distinct_and_unused(spark):
    slots = _calendar(spark, 7, LARGE, NEGATIVE)
    ids = [r["turn_id"] for r in calendar.refresh_appointment_calendar(slots, AS_OF).collect()]
    assert len(ids) == len(set(ids)) > 3


def test_calendar_until_a_given_day(spark):
    refreshed = calendar.refresh_appointment_calendar(_calendar(spark, 1), AS_OF, until=dt.date(2026, 6, 23))
    assert {r["turn_date"].day for r in refreshed.select("turn_date").distinct().collect()} == {18, 21, 22}


@pytest.mark.parametrize("bride_id,expected", [(1, dt.date(2026, 6, 18)), (2, None), (9, None)])
def test_booking_a_chosen_bride(spark, bride_id, expected):
    brides = frame(spark, "brides", [_bride(1, dt.date(2026, 6, 20), 7), _bride(2, None, 7)])
    booked, _ = booking.book_pickup(brides, _calendar(spark, 7), AS_OF, bride_id=bride_id)
    assert [r["turn_date"] for r in booked.collect()] == ([expected] if expected else [])


def test_delay_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    logged = dt.datetime(2026, 3, 8, 2, 30)  # an hour that New York skips
    requests = frame(spark, "alteration_requests", [(1, 1, 1, "x", logged, logged + dt.timedelta(minutes=4320))])
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert routing.late_requests(requests).first()["delay_minutes"] == 4320
        assert late_requests_stream(requests).first()["delay_minutes"] == 4320
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_names_match_in_any_case(spark):
    names = spark.createDataFrame([("Weiß  Anna ",), ("WEISS ANNA",)], "name string")
    assert names.select(name_key(names["name"])).distinct().count() == 1


def test_unused_slots_of_past_weeks_do_not_serve_later_brides(spark):
    slots = frame(spark, "appointments", [(i, 1, dt.date(2026, 6, 17), 510 + 30 * i, None, None) for i in range(5)])
    brides = frame(spark, "brides", [_bride(i, dt.date(2026, 7, 8), 1) for i in range(3)])
    assert [r["unmet"] for r in booking.studio_pickup_capacity(brides, slots, AS_OF).orderBy("week_start").collect()] == [0, 3]


def test_backfill_resumes_after_the_last_finished_day(spark, scratch, monkeypatch):
    out = os.path.join(scratch, f"backfill-{uuid.uuid4().hex}")
    # A bride whose dress is overdue from 2 June on, so that the first day has no rows.
    when = dt.datetime(2026, 1, 1)
    brides = frame(spark, "brides", [(1, "made up", None, dt.date(2026, 6, 1), 1, when)])
    tables = brides, frame(spark, "rentals", [(1, 1, 5, None, None, None, when)]), frame(spark, "appointments", [])
    first, last = dt.date(2026, 6, 1), dt.date(2026, 6, 4)
    compute, days = movements.movements_over_days, []

    def stop_on_third(*args):
        if len(days) == 2:
            raise RuntimeError("stopped")
        days.extend(args[3])
        return compute(*args)

    monkeypatch.setattr(movements, "movements_over_days", stop_on_third)
    with pytest.raises(RuntimeError):
        movements.daily_movements_backfill(*tables, first, last, out, days_per_pass=2)
    assert movements.written_days(spark, out) == set(days) == {dt.date(2026, 6, 1), dt.date(2026, 6, 2)}
    again = []
    monkeypatch.setattr(movements, "movements_over_days", lambda *args: again.extend(args[3]) or compute(*args))
    whole = movements.daily_movements_backfill(*tables, first, last, out)
    assert sorted(r["day"].day for r in whole.collect()) == [2, 3, 4]
    assert again == [dt.date(2026, 6, 3), dt.date(2026, 6, 4)]


def test_backfill_without_any_movements(spark, scratch):
    out = os.path.join(scratch, f"backfill-{uuid.uuid4().hex}")
    tables = frame(spark, "brides", []), frame(spark, "rentals", []), frame(spark, "appointments", [])
    days = dt.date(2026, 6, 1), dt.date(2026, 6, 2)
    assert movements.daily_movements_backfill(*tables, *days, out).count() == 0
    assert movements.written_days(spark, out) == set(days)
