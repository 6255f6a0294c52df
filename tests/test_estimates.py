"""Estimates stay within their stated error bounds; the sample is reproducible."""

from __future__ import annotations

import math

import pytest

from atelier.plans import estimates
from atelier.sources.tables import Salon
from tests.conftest import data_dir
from tests.oracle import duck


def _rank_bound_ok(values, q, v):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_estimates_within_bounds(spark, table_set):
    folder = data_dir(table_set)
    s = Salon(spark, folder)
    con = duck(folder)

    exact = {
        (y, m): c
        for y, m, c in con.sql(
            "SELECT year(event_date), month(event_date), count(DISTINCT r.bride_id) FROM rentals r "
            "JOIN brides b ON r.bride_id = b.bride_id WHERE event_date IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    }
    est = {(r.year, r.month): r.brides_est for r in estimates.approx_distinct_brides_by_month(s.rentals, s.brides).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    prices = {}
    for c, p in con.sql("SELECT category_id, dress_price FROM dresses WHERE dress_price IS NOT NULL").fetchall():
        prices.setdefault(c, []).append(p)
    rows = estimates.approx_price_quantiles_by_category(s.dresses).collect()
    assert {r.category_id for r in rows} == set(prices)
    for r in rows:
        values = prices[r.category_id]
        assert r.n == len(values) and r.p25 <= r.p50 <= r.p75
        assert all(_rank_bound_ok(values, q, v) for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)))

    loads = {}
    for skill, w in con.sql(
        "SELECT s.skill, count(a.fix_id) FROM seamstresses s LEFT JOIN alterations a ON a.seamstress_id = s.seamstress_id "
        "WHERE s.skill IN ('Simple', 'Standard', 'Complex') GROUP BY s.seamstress_id, s.skill"
    ).fetchall():
        loads.setdefault(skill, []).append(w)
    rows = estimates.approx_workload_percentiles(s.seamstresses, s.alterations).collect()
    assert {r.skill for r in rows} == set(loads)
    for r in rows:
        values = loads[r.skill]
        assert r.n == len(values) and r.p50 <= r.p90 <= r.p99
        assert all(_rank_bound_ok(values, q, v) for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)))

    total = con.sql("SELECT count(DISTINCT rental_id) FROM rentals").fetchall()[0][0]
    per_dress = dict(con.sql("SELECT dress_id, count(DISTINCT rental_id) FROM rentals GROUP BY 1").fetchall())
    top = {r.dress_id: r.rentals_est for r in estimates.approx_top_rented_dresses(s.rentals).collect()}
    assert all(d in top for d, c in per_dress.items() if c / total >= 0.005)
    assert all(per_dress[d] / total >= 0.0025 and abs(top[d] - per_dress[d]) <= 0.001 * total for d in top)


def test_audit_sample_is_reproducible_and_balanced(spark):
    folder = data_dir("odd")
    s = Salon(spark, folder)
    first = sorted(map(tuple, estimates.audit_sample_rentals(s.rentals, s.brides).collect()))
    again = sorted(map(tuple, estimates.audit_sample_rentals(s.rentals.repartition(7), s.brides).collect()))
    assert first == again
    assert len({r[0] for r in first}) == len(first)
    population = dict(
        duck(folder)
        .sql("SELECT b.studio_id, count(DISTINCT r.rental_id) FROM rentals r JOIN brides b ON r.bride_id = b.bride_id GROUP BY 1")
        .fetchall()
    )
    chosen = {}
    for _, studio, _, _ in first:
        chosen[studio] = chosen.get(studio, 0) + 1
    assert all(abs(chosen.get(st, 0) - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 2 for st, m in population.items())
