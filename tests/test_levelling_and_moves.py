"""Levelled jobs, moved-up pickups, the demand forecast and returning brides against plain loops and DuckDB."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter, defaultdict

import pytest

from atelier import jobs
from atelier.plans import moves, rebalancing, returning
from atelier.plans.settings import SNAPSHOT_RUN
from atelier.sources.tables import Salon
from atelier.streaming.changes import calendar_after
from tests.conftest import data_dir
from tests.frames import frame
from tests.oracle import duck


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_jobs_are_levelled_with_fewest_handovers(spark, scratch, size):
    s, out = Salon(spark, data_dir(size)), f"{scratch}/{uuid.uuid4().hex}"
    done = {r[0] for r in s.alteration_completions.select("fix_id").collect()}
    open_jobs = [r for r in s.alterations.select("fix_id", "fix_type", "seamstress_id").collect() if r.fix_id not in done]
    moved = {r.fix_id: r for r in jobs.rebalance_alterations(spark, data_dir(size), out).collect()}
    expected = set()
    for skill in ("Simple", "Standard", "Complex"):
        team = [r[0] for r in s.seamstresses.where(f"skill = '{skill}'").select("seamstress_id").collect()]
        held = defaultdict(list)
        for job in open_jobs:
            if job.fix_type == skill:
                held[job.seamstress_id if job.seamstress_id in team else None].append(job.fix_id)
        base, more = divmod(sum(map(len, held.values())), len(team))
        expected |= set(held[None])
        after = Counter(r.to_id for r in moved.values() if r.fix_type == skill)
        for place, who in enumerate(sorted(team, key=lambda who: (-len(held[who]), who))):
            share = base + (place < more)
            expected |= set(sorted(held[who])[share:])
            assert min(len(held[who]), share) + after[who] == share
    assert set(moved) == expected and moved
    assert all(moved[r.fix_id].from_id == r.seamstress_id for r in open_jobs if r.fix_id in moved)
    again = rebalancing.rebalance_alterations(s.seamstresses, spark.read.parquet(f"{out}/alterations"), s.alteration_completions)
    assert again.isEmpty()


def moved_one_by_one(slots, targets, today):
    """Offer each free slot of a studio, in order of time, to every later pickup."""
    found, calendar = [], defaultdict(dict)
    for r in slots:
        calendar[r.studio_id][r.turn_date, r.turn_minute] = (r.bride_id, r.turn_type)
    for studio, held in calendar.items():
        for slot in sorted(held):
            if slot[0] < today or held[slot][0] is not None:
                continue
            later = [(targets[b], b, at) for at, (b, kind) in held.items() if kind == "Pickup" and at > slot and targets.get(b) and targets[b] <= slot[0]]
            if later:
                _, bride, old = min(later)
                held[old], held[slot] = (None, None), (bride, "Pickup")
                found.append((studio, bride, *old, *slot))
    return found, {(studio, *slot): now for studio, held in calendar.items() for slot, now in held.items()}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_pickups_move_up_until_nobody_can(spark, scratch, size):
    s, out = Salon(spark, data_dir(size)), f"{scratch}/{uuid.uuid4().hex}"
    slots = calendar_after(s.appointments, s.table("appointment_changes"))
    targets = {r.bride_id: r.event_date - dt.timedelta(7) for r in s.brides.where("event_date IS NOT NULL").collect()}
    expected, calendar = moved_one_by_one(slots.collect(), targets, SNAPSHOT_RUN.moves_from)
    found = sorted(map(tuple, jobs.move_up_pickups(spark, data_dir(size), out=out).collect()))
    assert found == sorted(expected) and found
    after = spark.read.parquet(f"{out}/calendar")
    assert {(r.studio_id, r.turn_date, r.turn_minute): (r.bride_id, r.turn_type) for r in after.collect()} == calendar
    assert moves.move_up_pickups(after, s.brides, SNAPSHOT_RUN.moves_from).isEmpty()


def test_one_freed_slot_moves_several_brides(spark):
    day = lambda n: dt.date(2026, 6, n)
    big = 2**60 + 1
    slots = frame(spark, "appointments", [(1, 1, day(23), 510, None, None), (2, 1, day(24), 510, big, "Pickup"), (3, 1, day(25), 510, 2, "Pickup"), (4, 1, day(26), 510, 3, "Fitting")])
    brides = frame(spark, "brides", [(b, None, None, dt.date(2026, 6, 30), 1, dt.datetime(2026, 1, 1)) for b in (big, 3)] + [(2, None, None, dt.date(2026, 7, 1), 1, dt.datetime(2026, 1, 1))])
    found = sorted(map(tuple, moves.move_up_pickups(slots, brides, day(22)).collect()))
    assert found == [(1, 2, day(25), 510, day(24), 510), (1, big, day(24), 510, day(23), 510)]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_last_year(spark, size):
    rows = jobs.pickup_demand_forecast(spark, data_dir(size)).collect()
    studios = Salon(spark, data_dir(size)).brides.select("studio_id").distinct().count()
    assert len(rows) == 12 * studios == len({(r.studio_id, r.week_start) for r in rows})
    past = [r for r in rows if r.actual is not None]
    assert len(past) == 8 * studios and all(r.forecast >= 0 for r in rows)
    exact = duck(data_dir(size)).sql("""
        SELECT b.studio_id, r.taken_on - CAST(dayofweek(r.taken_on) AS INTEGER) AS week_start, count(DISTINCT r.rental_id)
        FROM rentals r JOIN brides b USING (bride_id) WHERE r.taken_on IS NOT NULL GROUP BY ALL""").fetchall()
    demand = {(studio, week): n for studio, week, n in exact}
    assert all(r.actual == demand.get((r.studio_id, r.week_start), 0) for r in past)
    assert all(r.last_year == demand.get((r.studio_id, r.week_start - dt.timedelta(364)), 0) for r in rows)
    assert sum(abs(r.forecast - r.actual) for r in past) < sum(abs(r.last_year - r.actual) for r in past)


@pytest.mark.parametrize("size", ["sf0.1", "odd"])
def test_returning_brides_within_the_error(spark, size):
    exact = {row[:2]: row[2:] for row in duck(data_dir(size)).sql(returning.RETURNING_BRIDES_SQL).fetchall()}
    found = {(r.year, r.month): r for r in jobs.approx_returning_brides(spark, data_dir(size)).collect()}
    assert set(found) == set(exact)
    for month, (brides, again, either) in exact.items():
        assert abs(found[month].brides_est - brides) <= 0.05 * brides
        assert abs(found[month].returning_est - again) <= 0.05 * either


def test_returning_brides_of_any_days(spark):
    at = lambda day: dt.datetime(2026, 3, day, 12)
    booked = [(1, 7, at(1)), (2, 8, at(2)), (3, 7, at(5)), (3, 7, at(5)), (4, 9, at(6)), (5, None, at(6))]
    days = returning.daily_bookers(frame(spark, "rentals", [(i, bride, 1, None, None, None, when) for i, bride, when in booked]))
    day = lambda n: dt.date(2026, 3, n)
    periods = spark.createDataFrame([(day(5), day(6), day(1)), (day(5), day(6), day(2)), (day(20), day(21), day(20))], "first_day date, last_day date, since date")
    rows = returning.returning_brides(days, periods).collect()
    assert {(r.first_day, r.since): (r.brides_est, r.returning_est) for r in rows} == {(day(5), day(1)): (2, 1), (day(5), day(2)): (2, 0), (day(20), day(20)): (0, 0)}
