"""Alteration schedule, dress copies and calendar history against plain loops and DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from atelier import jobs
from atelier.plans import copies, history, schedule
from atelier.plans.settings import SNAPSHOT_RUN
from atelier.sources.tables import Salon
from tests.conftest import data_dir
from tests.frames import frame
from tests.oracle import assert_same

TODAY = SNAPSHOT_RUN.today


def planned_one_by_one(rows, per_day):
    """Each seamstress's jobs in order, each on the first day with room."""
    by_seamstress = defaultdict(list)
    for fix_id, seamstress_id, due_on in rows:
        by_seamstress[seamstress_id].append((due_on is None, due_on or TODAY, fix_id, due_on))
    found = {}
    for held in by_seamstress.values():
        day, used = TODAY, 0
        for _, _, fix_id, due_on in sorted(held):
            if used == per_day:
                day, used = day + dt.timedelta(1), 0
            while day.isoweekday() in (5, 6):
                day += dt.timedelta(1)
            late = due_on is not None and day > due_on
            used += not late
            found[fix_id] = (None if late else day, late)
    return found


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
@pytest.mark.parametrize("per_day", [1, 3])
def test_schedule_equals_a_loop(spark, size, per_day):
    s = Salon(spark, data_dir(size))
    open_jobs = schedule.open_jobs(s.alterations, s.alteration_completions, s.seamstresses)
    found = schedule.alteration_schedule(open_jobs, s.brides, TODAY, per_day=per_day).collect()
    expected = planned_one_by_one([(r["fix_id"], r["seamstress_id"], r["due_on"]) for r in found], per_day)
    assert {r["fix_id"]: (r["work_on"], r["late"]) for r in found} == expected and len(found) == open_jobs.count()
    assert max(Counter((r["seamstress_id"], r["work_on"]) for r in found if r["work_on"]).values()) <= per_day


def test_schedule_plans_new_requests_too(spark):
    found = jobs.alteration_schedule(spark, data_dir("sf0.001"))
    new = Salon(spark, data_dir("sf0.001")).alteration_requests
    assert found.join(new, "fix_id", "left_semi").count() > 0 and found.groupBy("fix_id").count().where("count > 1").isEmpty()


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_copies_are_fewest_and_never_shared_too_soon(spark, size):
    found = jobs.dress_copies_needed(spark, data_dir(size))
    assert_same(found.drop("copy"), copies.COPIES_SQL, data_dir(size))
    last: dict[tuple[int, int], dt.date] = {}
    for r in sorted(found.collect(), key=lambda r: r["event_date"]):
        before = last.get((r["dress_id"], r["copy"]))
        assert 1 <= r["copy"] <= r["copies"] and (before is None or (r["event_date"] - before).days >= 15)
        last[r["dress_id"], r["copy"]] = r["event_date"]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_calendar_history(spark, size):
    found = jobs.calendar_history(spark, data_dir(size))
    assert_same(found, history.CALENDAR_HISTORY_SQL, data_dir(size))


def test_slots_at_any_moment(spark):
    day, at = dt.date(2026, 6, 16), lambda hour: dt.datetime(2026, 6, 15, hour)
    slots = frame(spark, "appointments", [(1, 1, day, 510, 7, "Pickup"), (2, 1, day, 540, None, None)])
    changes = frame(spark, "appointment_changes", [(5, 1, day, 510, None, None, at(9)), (6, 1, day, 510, 8, "Fitting", at(12)), (4, 1, day, 510, 9, "Pickup", at(9))])
    asked = [(510, at(8)), (510, at(9)), (510, at(12)), (540, at(12)), (570, at(12))]
    moments = spark.createDataFrame([(1, day, *a) for a in asked], "studio_id long, turn_date date, turn_minute int, moment timestamp_ntz")
    held = history.slots_at(history.calendar_history(slots, changes), moments).collect()
    assert {(r["turn_minute"], r["moment"]): r["held_bride_id"] for r in held} == dict(zip(asked, [7, None, 8, None, None]))
    assert len(held) == len(asked)
