"""Catalog, revenue and daily-movement rules on hand-built rows."""

from __future__ import annotations

import datetime as dt

from atelier.plans import catalog, movements, revenue
from tests.frames import frame

D = dt.date
TODAY = D(2024, 6, 12)
TS = dt.datetime(2024, 1, 1)


def _dress(dress_id, price, category=1, arrived=D(2024, 1, 1)):
    return (dress_id, category, f"style {dress_id}", price, arrived)


def _bride(bride_id, event, studio=1, name="Dana", phone="555-1234567"):
    return (bride_id, name, phone, event, studio, TS)


def _rental(rental_id, bride, dress, paid=True, taken=None, returned=None):
    return (rental_id, bride, dress, paid, taken, returned, TS)


def test_price_band_ends_and_categories(spark):
    dresses = frame(
        spark,
        "dresses",
        [_dress(1, 1999), _dress(2, 2000), _dress(3, 4000, 2), _dress(4, 4001), _dress(5, None), _dress(6, 3000, None)],
    )
    assert {r.dress_id for r in catalog.filter_dresses(dresses, 3000).collect()} == {2, 3, 6}
    assert {r.dress_id for r in catalog.filter_dresses(dresses, 3000, (1, None)).collect()} == {2}
    assert catalog.filter_dresses(dresses, None).count() == 0


def test_age_labels_count_month_boundaries(spark):
    arrivals = {
        1: D(2024, 7, 1), 2: D(2024, 5, 1), 3: D(2024, 4, 30), 4: D(2024, 2, 1),
        5: D(2024, 1, 31), 6: D(2023, 10, 1), 7: D(2023, 9, 30), 8: None,
    }
    dresses = frame(spark, "dresses", [_dress(i, 100, 1, a) for i, a in arrivals.items()])
    got = {r.dress_id: r.arrival_status for r in catalog.label_dress_age(dresses, TODAY).collect()}
    assert got == {
        1: "New Release", 2: "New Release", 3: "Trendy", 4: "Trendy",
        5: "Relatively New", 6: "Relatively New", 7: "Previous Seasons", 8: "Previous Seasons",
    }


def test_buffer_overuse_and_rank_gaps(spark):
    wanted = D(2024, 7, 1)
    dresses = frame(
        spark,
        "dresses",
        [_dress(1, 3000, 1, D(2024, 3, 1)), _dress(2, 3000, 1, D(2024, 2, 1)), _dress(3, 3000, 1, D(2024, 1, 1)),
         _dress(4, 3000, 2), _dress(5, 3000, 3), _dress(6, 3000, 4)],
    )
    brides = frame(spark, "brides", [_bride(1, D(2024, 6, 16)), _bride(2, D(2024, 6, 17)), _bride(3, D(2025, 1, 1)), _bride(4, None)])
    rentals = frame(
        spark,
        "rentals",
        [
            _rental(1, 1, 1),  # free again exactly 15 days after the wedding
            _rental(2, 2, 2), _rental(2, 2, 2),  # one day later: still blocked (a repeated copy)
            _rental(3, 3, 3),  # a later wedding blocks too
            _rental(4, 4, 4), _rental(5, 4, 4), _rental(6, 4, 4),  # three bookings: still offered
            _rental(7, 4, 5), _rental(8, 4, 5), _rental(9, 4, 5), _rental(10, 4, 5),  # four: retired
            _rental(11, 99, 6), _rental(12, 99, 6), _rental(13, 99, 6), _rental(14, 98, 6),  # unknown brides only
        ],
    )
    available = catalog.available_dresses(dresses, rentals, brides, wanted, 3000, (), TODAY)
    got = {r.dress_id: r.recency_rank for r in available.collect()}
    assert got == {1: 1, 4: 1, 6: 1}
    assert {r.dress_id for r in catalog.overused_dresses(rentals).collect()} == {5, 6}
    buffer = {r.dress_id: r.last_event for r in catalog.dresses_in_buffer(rentals, brides, dresses, wanted).collect()}
    assert buffer == {2: D(2024, 6, 17), 3: D(2025, 1, 1)}


def test_revenue_sentences(spark):
    dresses = frame(spark, "dresses", [_dress(1, 3000), _dress(2, 4500), _dress(3, 0)])
    brides = frame(spark, "brides", [_bride(1, D(2023, 6, 10)), _bride(2, D(2024, 6, 20)), _bride(3, D(2023, 8, 1))])
    rentals = frame(spark, "rentals", [_rental(1, 1, 1, False), _rental(2, 2, 2), _rental(3, 3, 3)])
    monthly = revenue.monthly_revenue(rentals, dresses, brides)
    got = {r.month: r.message for r in revenue.revenue_report([6, 7, 8, 0, 13], monthly).collect()}
    assert got == {
        6: "Total Revenue for June: 7500 ILS",
        7: "No revenue recorded for July",
        8: "Total Revenue for August: 0 ILS",
        0: "No revenue recorded for December",
        13: "No revenue recorded for January",
    }


def test_daily_movements(spark):
    slots = frame(
        spark,
        "appointments",
        [(1, 1, TODAY, 510, 1, "Pickup"), (2, 1, TODAY, 540, 2, "Pickup"), (3, 1, TODAY, 570, 3, "Fitting"),
         (4, 1, TODAY, 600, 5, "Pickup")],
    )
    brides = frame(
        spark,
        "brides",
        [_bride(1, D(2024, 6, 20)), _bride(2, D(2024, 6, 20)), _bride(3, D(2024, 6, 20)), _bride(4, TODAY),
         _bride(5, D(2024, 6, 11)), _bride(6, D(2024, 6, 11))],
    )
    rentals = frame(
        spark,
        "rentals",
        [
            _rental(1, 1, 10),  # pickup due
            _rental(2, 2, 20, True, D(2024, 6, 1)),  # already collected
            _rental(3, 3, 30),  # only a fitting today
            _rental(4, 4, 40),  # wedding today: not yet overdue
            _rental(5, 5, 50),  # pickup today and overdue: both rows
            _rental(6, 6, 60), _rental(7, 6, 60),  # two identical overdue rows
        ],
    )
    due = sorted((r.bride_id, r.dress_id) for r in movements.pickups_due(brides, rentals, slots, TODAY).collect())
    assert due == [(1, 10), (5, 50)]
    late = sorted((r.bride_id, r.dress_id) for r in movements.overdue_returns(brides, rentals, TODAY).collect())
    assert late == [(5, 50), (6, 60), (6, 60)]
    merged = sorted((r.bride_id, r.action) for r in movements.daily_movements(brides, rentals, slots, TODAY).collect())
    assert merged == [(1, "Pickup"), (5, "Overdue Return"), (5, "Pickup"), (6, "Overdue Return")]
