"""Calendar upkeep: purge boundary, windows, closed days and repeated runs."""

from __future__ import annotations

import datetime as dt

from atelier.plans import calendar
from tests.frames import frame

D = dt.date
AS_OF = dt.datetime(2024, 6, 12, 10, 0)  # a Wednesday


def _slot(turn_id, studio, day, minute=510, bride=None, kind=None):
    return (turn_id, studio, day, minute, bride, kind)


def test_empty_calendar_window_and_generation(spark):
    empty = frame(spark, "appointments", [_slot(1, 1, D(2024, 1, 1))])
    window = {r.studio_id: (r.start_date, r.end_date) for r in calendar.calendar_window(empty, AS_OF).collect()}
    assert window == {1: (D(2024, 6, 12), D(2024, 8, 12))}
    new = calendar.generate_appointment_slots(empty, AS_OF).collect()
    assert len(new) == 645
    assert len({r.turn_id for r in new}) == 645 and min(r.turn_id for r in new) > 1
    assert all(r.turn_date.isoweekday() not in (5, 6) for r in new)


def test_window_starting_on_friday_skips_the_weekend(spark):
    slots = frame(spark, "appointments", [_slot(1, 1, D(2024, 6, 13))])
    windows = spark.createDataFrame([(1, D(2024, 6, 14), D(2024, 6, 17))], "studio_id long, start_date date, end_date date")
    days = {r.turn_date for r in calendar.open_day_slots(windows).collect()}
    assert days == {D(2024, 6, 16)}
    assert calendar.calendar_window(slots, AS_OF).first().start_date == D(2024, 6, 14)


def test_legacy_first_day_keeps_friday_and_saturday(spark):
    windows = spark.createDataFrame([(1, D(2024, 6, 14), D(2024, 6, 17))], "studio_id long, start_date date, end_date date")
    days = sorted({r.turn_date for r in calendar.open_day_slots(windows, legacy_first_day=True).collect()})
    assert days == [D(2024, 6, 14), D(2024, 6, 15), D(2024, 6, 16)]
    saturday = spark.createDataFrame([(1, D(2024, 6, 15), D(2024, 6, 17))], "studio_id long, start_date date, end_date date")
    days = sorted({r.turn_date for r in calendar.open_day_slots(saturday, legacy_first_day=True).collect()})
    assert days == [D(2024, 6, 15), D(2024, 6, 16)]


def test_purge_boundary_depends_on_the_time_of_day(spark):
    slots = frame(spark, "appointments", [_slot(1, 1, D(2024, 6, 4)), _slot(2, 1, D(2024, 6, 5)), _slot(3, 1, D(2024, 6, 6))])
    kept = {r.turn_date for r in calendar.purge_old_appointments(slots, AS_OF).collect()}
    assert kept == {D(2024, 6, 6)}
    midnight = {r.turn_date for r in calendar.purge_old_appointments(slots, dt.datetime(2024, 6, 12)).collect()}
    assert midnight == {D(2024, 6, 5), D(2024, 6, 6)}


def test_refresh_twice_changes_nothing(spark):
    slots = frame(spark, "appointments", [_slot(1, 1, D(2024, 6, 10), 510, 5, "Pickup"), _slot(2, 2, D(2024, 6, 20))])
    once = calendar.refresh_appointment_calendar(slots, AS_OF)
    twice = calendar.refresh_appointment_calendar(once, AS_OF)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_anomalies(spark):
    rows = [_slot(i, 1, D(2024, 6, 9), 510 + 30 * i) for i in range(15)]  # a full Sunday
    rows += [_slot(20, 1, D(2024, 6, 10), 510)]  # a partial Monday
    rows += [_slot(21, 1, D(2024, 6, 14), 510)]  # a Friday
    rows += [_slot(22 + i, 1, D(2024, 6, 16), 510 + 30 * i) for i in range(14)] + [_slot(40, 1, D(2024, 6, 16), 945)]
    got = {(r.day, r.issue, r.slots) for r in calendar.calendar_anomalies(frame(spark, "appointments", rows)).collect()}
    assert got == {
        (D(2024, 6, 10), "partial_day", 1),
        (D(2024, 6, 11), "missing_day", 0),
        (D(2024, 6, 12), "missing_day", 0),
        (D(2024, 6, 13), "missing_day", 0),
        (D(2024, 6, 14), "closed_day", 1),
        (D(2024, 6, 16), "partial_day", 15),
    }
