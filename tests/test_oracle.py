"""Each job equals a DuckDB statement over the same tables (small and odd table sets)."""

from __future__ import annotations

import pytest

from atelier import jobs
from atelier.plans import booking, calendar, catalog, movements, quality, registrations, revenue, routing, substitutes, weddings
from atelier.sources import ingest, inventory
from atelier.streaming import changes, intake, no_shows
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = {
    "pickup_targets": (jobs.pickup_targets, booking.PICKUP_TARGETS_SQL),
    "pending_brides": (jobs.pending_brides, booking.PENDING_BRIDES_SQL),
    "first_free_slot": (jobs.first_free_slot, booking.FIRST_FREE_SLOT_SQL),
    "duplicate_pickups": (jobs.duplicate_pickups, booking.DUPLICATE_PICKUPS_SQL),
    "pickup_lead_days": (jobs.pickup_lead_days, booking.PICKUP_LEAD_DAYS_SQL),
    "purge_old_appointments": (jobs.purge_old_appointments, calendar.PURGE_OLD_APPOINTMENTS_SQL),
    "calendar_window": (jobs.calendar_window, calendar.CALENDAR_WINDOW_SQL),
    "studio_day_utilization": (jobs.studio_day_utilization, calendar.STUDIO_DAY_UTILIZATION_SQL),
    "turn_id_collisions": (jobs.turn_id_collisions, calendar.TURN_ID_COLLISIONS_SQL),
    "calendar_anomalies": (jobs.calendar_anomalies, calendar.CALENDAR_ANOMALIES_SQL),
    "filter_dresses": (jobs.filter_dresses, catalog.FILTER_DRESSES_SQL),
    "label_dress_age": (jobs.label_dress_age, catalog.LABEL_DRESS_AGE_SQL),
    "rank_dresses": (jobs.rank_dresses, catalog.RANK_DRESSES_SQL),
    "search_dresses": (jobs.search_dresses, catalog.SEARCH_DRESSES_SQL),
    "dresses_in_buffer": (jobs.dresses_in_buffer, catalog.DRESSES_IN_BUFFER_SQL),
    "overused_dresses": (jobs.overused_dresses, catalog.OVERUSED_DRESSES_SQL),
    "available_dresses": (jobs.available_dresses, catalog.AVAILABLE_DRESSES_SQL),
    "dress_next_free_date": (jobs.dress_next_free_date, catalog.DRESS_NEXT_FREE_DATE_SQL),
    "category_catalog_summary": (jobs.category_catalog_summary, catalog.CATEGORY_CATALOG_SUMMARY_SQL),
    "available_dresses_by_status": (jobs.available_dresses_by_status, catalog.AVAILABLE_DRESSES_BY_STATUS_SQL),
    "load_salon_tables": (jobs.load_salon_tables, inventory.LOAD_SALON_TABLES_SQL),
    "ingest_rentals": (jobs.ingest_rentals, ingest.INGEST_RENTALS_SQL),
    "rental_quarantine": (jobs.rental_quarantine, ingest.RENTAL_QUARANTINE_SQL),
    "duplicate_bride_registrations": (jobs.duplicate_bride_registrations, quality.DUPLICATE_BRIDE_REGISTRATIONS_SQL),
    "late_alteration_requests": (jobs.late_alteration_requests, routing.LATE_ALTERATION_REQUESTS_SQL),
    "register_sql_functions": (jobs.register_sql_functions, catalog.AVAILABLE_DRESSES_SQL),
    "pickups_due": (jobs.pickups_due, movements.PICKUPS_DUE_SQL),
    "overdue_returns": (jobs.overdue_returns, movements.OVERDUE_RETURNS_SQL),
    "daily_movements": (jobs.daily_movements, movements.DAILY_MOVEMENTS_SQL),
    "daily_movements_backfill": (jobs.daily_movements_backfill, movements.DAILY_MOVEMENTS_BACKFILL_SQL),
    "overdue_unpaid_rentals": (jobs.overdue_unpaid_rentals, movements.OVERDUE_UNPAID_RENTALS_SQL),
    "rental_status": (jobs.rental_status, movements.RENTAL_STATUS_SQL),
    "return_lateness": (jobs.return_lateness, movements.RETURN_LATENESS_SQL),
    "monthly_revenue": (jobs.monthly_revenue, revenue.MONTHLY_REVENUE_SQL),
    "revenue_report": (jobs.revenue_report, revenue.REVENUE_REPORT_SQL),
    "revenue_by_year_month": (jobs.revenue_by_year_month, revenue.REVENUE_BY_YEAR_MONTH_SQL),
    "revenue_by_studio_month": (jobs.revenue_by_studio_month, revenue.REVENUE_BY_STUDIO_MONTH_SQL),
    "revenue_drilldown": (jobs.revenue_drilldown, revenue.REVENUE_DRILLDOWN_SQL),
    "revenue_by_category": (jobs.revenue_by_category, revenue.REVENUE_BY_CATEGORY_SQL),
    "top_dresses_by_revenue": (jobs.top_dresses_by_revenue, revenue.TOP_DRESSES_BY_REVENUE_SQL),
    "unpaid_balance_by_bride": (jobs.unpaid_balance_by_bride, revenue.UNPAID_BALANCE_BY_BRIDE_SQL),
    "classify_alteration_requests": (jobs.classify_alteration_requests, routing.CLASSIFY_ALTERATION_REQUESTS_SQL),
    "rejected_alteration_requests": (jobs.rejected_alteration_requests, routing.REJECTED_ALTERATION_REQUESTS_SQL),
    "seamstress_workload": (jobs.seamstress_workload, routing.SEAMSTRESS_WORKLOAD_SQL),
    "least_loaded_seamstress": (jobs.least_loaded_seamstress, routing.LEAST_LOADED_SEAMSTRESS_SQL),
    "skill_load_summary": (jobs.skill_load_summary, routing.SKILL_LOAD_SUMMARY_SQL),
    "alteration_type_audit": (jobs.alteration_type_audit, routing.ALTERATION_TYPE_AUDIT_SQL),
    "stream_intake_daily_counts": (jobs.stream_intake_daily_counts, intake.INTAKE_DAILY_COUNTS_SQL),
    "stream_late_requests": (jobs.stream_late_requests, routing.LATE_ALTERATION_REQUESTS_SQL),
    "stream_rental_revenue": (jobs.stream_rental_revenue, revenue.REVENUE_BY_YEAR_MONTH_SQL),
    "stream_rental_handovers": (jobs.stream_rental_handovers, changes.RENTAL_HANDOVERS_SQL),
    "stream_calendar_changes": (jobs.stream_calendar_changes, changes.CALENDAR_CHANGES_SQL),
    "stream_pickup_no_shows": (jobs.stream_pickup_no_shows, no_shows.PICKUP_NO_SHOWS_SQL),
    "substitute_dresses": (jobs.substitute_dresses, substitutes.SUBSTITUTE_DRESSES_SQL),
    "merge_bride_registrations": (jobs.merge_bride_registrations, registrations.MERGE_BRIDE_REGISTRATIONS_SQL),
    "seamstress_backlog": (jobs.seamstress_backlog, routing.SEAMSTRESS_BACKLOG_SQL),
    "dress_turnaround": (jobs.dress_turnaround, catalog.DRESS_TURNAROUND_SQL),
    "wedding_readiness": (jobs.wedding_readiness, weddings.WEDDING_READINESS_SQL),
    "calendar_extension": (lambda spark, folder: jobs.calendar_extension(spark, folder).drop("turn_id"), booking.CALENDAR_EXTENSION_SQL),
    "generate_appointment_slots": (
        lambda spark, folder: jobs.generate_appointment_slots(spark, folder).drop("turn_id"),
        calendar.GENERATE_APPOINTMENT_SLOTS_SQL,
    ),
    "studio_pickup_capacity": (jobs.studio_pickup_capacity, booking.STUDIO_PICKUP_CAPACITY_SQL),
    "seamstress_skill_anomalies": (jobs.seamstress_skill_anomalies, quality.SEAMSTRESS_SKILL_ANOMALIES_SQL),
}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, table_set):
    job, sql = CASES[name]
    folder = data_dir(table_set)
    assert_same(job(spark, folder), sql, folder)
