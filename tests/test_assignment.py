"""Least-loaded assignment equals handing jobs out one at a time."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from atelier import jobs
from atelier.functions.rules import ADD, HEM, NARROW, ZIP
from atelier.operators.leveling import assign_least_loaded
from atelier.plans.routing import RejectedRequests, assign_alterations, cover_leave, merge_assigned, rejected_requests
from atelier.sources.tables import Salon
from tests.conftest import data_dir
from tests.frames import frame


def greedy(jobs, workers):
    """The plain loop: each job in id order to the least-loaded worker of its group."""
    loads = {w: load for w, (_, load) in workers.items()}
    out = {}
    for job_id, group in sorted(jobs):
        pool = [(loads[w], w) for w, (g, _) in workers.items() if g == group]
        if not pool:
            out[job_id] = None
            continue
        _, w = min(pool)
        loads[w] += 1
        out[job_id] = w
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    workers=st.dictionaries(
        st.integers(1, 60), st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 12)), min_size=0, max_size=8
    ),
    jobs=st.lists(st.sampled_from(["a", "b", "c"]), min_size=0, max_size=40),
)
def test_matches_greedy_loop(spark, workers, jobs):
    numbered = [(100 + 3 * i, g) for i, g in enumerate(jobs)]
    job_df = spark.createDataFrame(numbered or [(0, "a")], "job_id long, grp string")
    if not numbered:
        job_df = job_df.limit(0)
    worker_df = spark.createDataFrame(
        [(w, g, load) for w, (g, load) in workers.items()] or [(0, "z", 0)], "worker_id long, grp string, load long"
    )
    got = {
        r.job_id: r.worker_id
        for r in assign_least_loaded(
            job_df, worker_df, group="grp", job_id="job_id", worker_id="worker_id", load="load"
        ).collect()
    }
    assert got == greedy(numbered, workers)


def test_long_runs_are_chunked(spark):
    # One idle worker and one busy one: the idle worker takes a run far longer than a chunk.
    jobs = spark.range(5000).selectExpr("id * 7 AS job_id", "'a' AS grp")
    workers = spark.createDataFrame([(1, "a", 0), (2, "a", 3000)], "worker_id long, grp string, load long")
    got = assign_least_loaded(jobs, workers, group="grp", job_id="job_id", worker_id="worker_id", load="load")
    counts = {r.worker_id: r["count"] for r in got.groupBy("worker_id").count().collect()}
    assert counts == {1: 4000, 2: 1000}


def _routing_tables(spark):
    # Descriptions are made up for the test from the four keywords.
    at = dt.datetime(2024, 6, 12, 9, 0)
    seamstresses = frame(
        spark,
        "seamstresses",
        [(1, "s1", "Complex", dt.date(2020, 1, 1)), (2, "s2", "Complex", dt.date(2020, 1, 1)),
         (3, "s3", "Standard", dt.date(2020, 1, 1)), (4, "s4", "complex", dt.date(2020, 1, 1))],
    )
    history = frame(
        spark,
        "alterations",
        [(1, 1, 1, ZIP, "Complex", 1, at), (2, 1, 1, ZIP, "Complex", 1, at)],
    )
    requests = frame(
        spark,
        "alteration_requests",
        [
            (10, 1, 1, ZIP, at, at),
            (11, 1, 1, NARROW + " " + ADD, at, at),
            (12, 1, 1, ADD, at, at),
            (12, 1, 1, ADD, at, at),
            (13, 1, 1, HEM + " " + NARROW, at, at),
            (14, 1, 1, HEM + " x", at, at),
            (15, 1, 1, "x " + HEM, at, at),
            (16, 1, 1, "x" * 100 + ZIP, at, at),
            (17, 1, 1, "Zipper", at, at),
            (18, 1, 1, None, at, at),
            (19, 1, 1, " " + HEM, at, at),
            (20, 1, 1, "", at, at),
        ],
    )
    return seamstresses, history, requests


def test_rule_order_ties_and_missing_skills(spark):
    seamstresses, history, requests = _routing_tables(spark)
    got = {r.fix_id: (r.fix_type, r.seamstress_id) for r in assign_alterations(requests, history, seamstresses).collect()}
    assert got == {
        10: ("Complex", 2),
        11: ("Complex", 2),
        12: ("Complex", 1),
        13: ("Standard", 3),
        14: ("Simple", None),
    }
    reasons = {r.fix_id: r.reason for r in rejected_requests(requests).collect()}
    assert reasons == {
        15: "no_keyword", 16: "no_keyword", 17: "no_keyword", 18: "missing_description", 19: "no_keyword", 20: "no_keyword"
    }


def test_fail_mode_raises_before_writing(spark):
    seamstresses, history, requests = _routing_tables(spark)
    with pytest.raises(RejectedRequests):
        assign_alterations(requests, history, seamstresses, on_invalid="fail")


def test_merge_is_idempotent(spark):
    from atelier.sources.tables import Salon

    s = Salon(spark, data_dir("sf0.001"))
    assigned = assign_alterations(s.alteration_requests, s.alterations, s.seamstresses)
    once = merge_assigned(s.alterations, assigned)
    twice = merge_assigned(once, assigned)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == s.alterations.count() + assigned.count()


def test_workload_after_assignment_adds_up(spark):
    from atelier.plans.routing import workload_after_assignment
    from atelier.sources.tables import Salon

    s = Salon(spark, data_dir("odd"))
    assigned = assign_alterations(s.alteration_requests, s.alterations, s.seamstresses)
    report = workload_after_assignment(s.seamstresses, s.alterations, assigned).collect()
    assert sum(r.added for r in report) == assigned.where("seamstress_id IS NOT NULL").count()
    assert all(r.after == r.before + r.added for r in report)
    assert len(report) == s.seamstresses.count()


def test_repartitioning_changes_nothing(spark):
    from atelier.sources.tables import Salon

    s = Salon(spark, data_dir("odd"))
    first = assign_alterations(s.alteration_requests, s.alterations, s.seamstresses)
    shuffled = assign_alterations(s.alteration_requests.repartition(7), s.alterations.repartition(5), s.seamstresses)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, shuffled.collect()))


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_open_jobs_are_covered_as_by_the_plain_loop(spark, scratch, table_set):
    folder, out = data_dir(table_set), f"{scratch}/leave-{table_set}"
    got = {r.fix_id: (r.fix_type, r.seamstress_id) for r in jobs.cover_seamstress_leave(spark, folder, out=out).collect()}
    salon = Salon(spark, folder)
    finished = {r.fix_id for r in salon.alteration_completions.collect()}
    history = {r.fix_id: r for r in salon.alterations.collect()}
    held = [r for r in history.values() if r.seamstress_id is not None and r.fix_id not in finished]
    loads = Counter(r.seamstress_id for r in held)
    colleagues = {r.seamstress_id: (r.skill, loads[r.seamstress_id]) for r in salon.seamstresses.collect() if r.seamstress_id != 1 and r.skill}
    left = {r.fix_id: r.fix_type for r in held if r.seamstress_id == 1}
    expected = greedy(left.items(), colleagues)
    assert left and got == {fix_id: (left[fix_id], worker) for fix_id, worker in expected.items()}
    written = {r.fix_id: r for r in spark.read.parquet(f"{out}/alterations").collect()}
    assert {i: r.seamstress_id for i, r in written.items()} == {i: expected.get(i, r.seamstress_id) for i, r in history.items()}


def test_nothing_to_cover(spark):
    none = frame(spark, "alterations", [])
    assert cover_leave(frame(spark, "seamstresses", []), none, none.select("fix_id"), 1).count() == 0
