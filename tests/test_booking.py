"""Pickup booking: distinct slots in (target, bride) order, calendars extended as needed."""

from __future__ import annotations

import collections
import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from atelier.plans import booking
from atelier.sources.snapshots import save_snapshot
from tests.frames import frame

D = dt.date


def _appointment(turn_id, studio, day, minute, bride=None, kind=None):
    return (turn_id, studio, day, minute, bride, kind)


def _bride(bride_id, studio, event):
    return (bride_id, f"bride {bride_id}", "555-0000000", event, studio, dt.datetime(2024, 1, 1))


def brute_force(appointments, brides, today):
    """Serve requests one at a time, extending a studio's calendar day by day when it runs out."""
    holders = {a[4] for a in appointments if a[5] == "Pickup" and a[4] is not None}
    requests = sorted(
        (event - dt.timedelta(days=7), bride_id, studio)
        for bride_id, _, _, event, studio, _ in brides
        if bride_id not in holders and event is not None and event - dt.timedelta(days=7) >= today
    )
    free = collections.defaultdict(list)
    last = {}
    for _, studio, day, minute, bride, _ in appointments:
        last[studio] = max(last.get(studio, day), day)
        if bride is None:
            free[studio].append((day, minute))
    taken, out = set(), {}
    for target, bride_id, studio in requests:
        while True:
            options = sorted(s for s in free[studio] if s[0] >= target and (studio, s) not in taken)
            if options:
                break
            day = last[studio] + dt.timedelta(days=1) if studio in last else today
            while day.isoweekday() in (5, 6):
                day += dt.timedelta(days=1)
            free[studio].extend((day, 510 + 30 * k) for k in range(15))
            last[studio] = day
        taken.add((studio, options[0]))
        out[bride_id] = (studio, target, *options[0])
    return out


def test_three_slots_six_brides(spark, scratch):
    today = D(2024, 6, 12)
    appointments = frame(
        spark,
        "appointments",
        [_appointment(1, 7, D(2024, 6, 13), 510), _appointment(2, 7, D(2024, 6, 13), 540), _appointment(3, 7, D(2024, 6, 16), 510),
         _appointment(4, 7, D(2024, 6, 16), 540, None, "Pickup")],
    )
    brides = frame(
        spark,
        "brides",
        [_bride(1, 7, D(2024, 6, 20)), _bride(2, 7, D(2024, 6, 20)), _bride(3, 7, D(2024, 6, 20)),
         _bride(4, 7, D(2024, 6, 21)), _bride(5, 7, D(2024, 7, 1)), _bride(6, 7, None)],
    )
    assert booking.pending_brides(brides, appointments).count() == 6
    bookings, calendar = booking.book_all_pickups(brides, appointments, today)
    got = {r.bride_id: (r.turn_date, r.turn_minute) for r in bookings.collect()}
    assert got == {
        1: (D(2024, 6, 13), 510),
        2: (D(2024, 6, 13), 540),
        3: (D(2024, 6, 16), 510),
        4: (D(2024, 6, 16), 540),
        5: (D(2024, 6, 24), 510),
    }
    cal = calendar.collect()
    assert len({(r.studio_id, r.turn_date, r.turn_minute) for r in cal}) == len(cal)
    assert len({r.turn_id for r in cal}) == len(cal)
    # Generated days run from the day after the last slot to the last day booked, all 15 slots each.
    generated_days = sorted({r.turn_date for r in cal if r.turn_id > 4})
    assert generated_days == [D(2024, 6, 17), D(2024, 6, 18), D(2024, 6, 19), D(2024, 6, 20), D(2024, 6, 23), D(2024, 6, 24)]
    assert all(len([r for r in cal if r.turn_date == d]) == 15 for d in generated_days)
    stored = save_snapshot(calendar, f"{scratch}/calendar-{uuid.uuid4().hex}")
    again, _ = booking.book_all_pickups(brides, stored, today)
    assert again.count() == 0


def test_without_extension_late_brides_stay_unbooked(spark):
    today = D(2024, 6, 12)
    appointments = frame(
        spark,
        "appointments",
        [_appointment(1, 7, D(2024, 6, 13), 510), _appointment(2, 7, D(2024, 6, 13), 540), _appointment(3, 7, D(2024, 6, 16), 510)],
    )
    brides = frame(
        spark,
        "brides",
        [_bride(1, 7, D(2024, 6, 20)), _bride(2, 7, D(2024, 6, 20)), _bride(3, 7, D(2024, 6, 20)),
         _bride(4, 7, D(2024, 6, 21)), _bride(5, 7, D(2024, 7, 1))],
    )
    bookings, calendar = booking.book_all_pickups(brides, appointments, today, extend=False)
    got = {r.bride_id: (r.turn_date, r.turn_minute) for r in bookings.collect()}
    assert got == {
        1: (D(2024, 6, 13), 510),
        2: (D(2024, 6, 13), 540),
        3: (D(2024, 6, 16), 510),
        4: (None, None),
        5: (None, None),
    }
    assert calendar.count() == 3 and calendar.where("turn_type = 'Pickup'").count() == 3


def test_book_pickup_takes_latest_target(spark):
    today = D(2024, 6, 12)
    appointments = frame(spark, "appointments", [_appointment(1, 7, D(2024, 6, 13), 510)])
    brides = frame(spark, "brides", [_bride(1, 7, D(2024, 6, 20)), _bride(2, 7, D(2024, 7, 1)), _bride(3, 7, D(2024, 7, 1))])
    one, calendar = booking.book_pickup(brides, appointments, today)
    row = one.collect()
    assert [(r.bride_id, r.turn_date, r.turn_minute, r.generated) for r in row] == [(2, D(2024, 6, 24), 510, True)]
    assert calendar.where("bride_id = 2 AND turn_type = 'Pickup'").count() == 1


def test_studio_without_calendar_starts_today(spark):
    today = D(2024, 6, 14)  # a Friday: the first generated day is Sunday
    appointments = frame(spark, "appointments", [_appointment(1, 1, D(2024, 6, 13), 510)])
    brides = frame(spark, "brides", [_bride(1, 9, D(2024, 6, 21))])
    bookings, _ = booking.book_all_pickups(brides, appointments, today)
    assert [(r.turn_date, r.turn_minute) for r in bookings.collect()] == [(D(2024, 6, 16), 510)]


def test_first_free_slot_reserves_nothing(spark):
    appointments = frame(
        spark,
        "appointments",
        [_appointment(1, 7, D(2024, 6, 13), 540), _appointment(2, 7, D(2024, 6, 13), 510, 99, "Fitting"),
         _appointment(3, 7, D(2024, 6, 20), 510)],
    )
    brides = frame(spark, "brides", [_bride(1, 7, D(2024, 6, 20)), _bride(2, 7, D(2024, 6, 20)), _bride(3, 7, D(2024, 6, 28)),
                                     _bride(4, 7, None)])
    got = {r.bride_id: (r.turn_id, r.turn_date, r.turn_minute) for r in booking.first_free_slot(brides, appointments).collect()}
    assert got == {1: (1, D(2024, 6, 13), 540), 2: (1, D(2024, 6, 13), 540), 3: (None, None, None)}


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    slots=st.sets(st.tuples(st.integers(1, 2), st.integers(0, 9), st.sampled_from([510, 540, 570])), max_size=12),
    brides=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 16)), max_size=14),
)
def test_matches_one_at_a_time_booking(spark, slots, brides):
    base = D(2024, 6, 9)  # a Sunday
    today = D(2024, 6, 10)
    appts = [_appointment(i + 1, s, base + dt.timedelta(days=d), m) for i, (s, d, m) in enumerate(sorted(slots))]
    people = [_bride(i + 1, s, today + dt.timedelta(days=7 + d)) for i, (s, d) in enumerate(brides)]
    appointments = frame(spark, "appointments", appts)
    bride_df = frame(spark, "brides", people)
    bookings, calendar = booking.book_all_pickups(bride_df, appointments, today)
    got = {r.bride_id: (r.studio_id, r.target_date, r.turn_date, r.turn_minute) for r in bookings.collect()}
    assert got == brute_force(appts, people, today)
    keys = [(r.studio_id, r.turn_date, r.turn_minute) for r in calendar.collect()]
    assert len(keys) == len(set(keys))


def test_repartitioning_changes_nothing(spark):
    from atelier.sources.tables import Salon
    from tests.conftest import data_dir

    s = Salon(spark, data_dir("odd"))
    as_of = dt.datetime(2026, 6, 16, 10)
    first, _ = booking.book_all_pickups(s.brides, s.appointments, as_of)
    shuffled, _ = booking.book_all_pickups(s.brides.repartition(7), s.appointments.repartition(3), as_of)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, shuffled.collect()))
