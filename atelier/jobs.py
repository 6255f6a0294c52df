"""The salon's jobs as runnable entry points over a folder of tables.

Each function takes a Spark session and the folder holding the seven salon
tables (``brides.parquet``, ``dresses.parquet``, ...), runs one job with the
settings of a :class:`~atelier.plans.settings.DailyRun` (by default the run the
shipped snapshot was taken for) and returns its result as a DataFrame. Jobs
that persist tables write below the cluster's shared checkpoint folder, each
run to a location of its own, and return what they wrote as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from atelier.functions.sql import register_sql_functions as _register
from atelier.plans import booking, calendar, catalog, copies, estimates, forecast, history, movements, moves, nightly, quality, rebalancing, registrations, returning, revenue, routing, schedule, substitutes, weddings
from atelier.plans.settings import SNAPSHOT_RUN, DailyRun
from atelier.sources import ingest, inventory
from atelier.sources.schemas import ALTERATIONS, APPOINTMENTS
from atelier.sources.snapshots import save_snapshot as _save
from atelier.sources.tables import Salon, feed_location
from atelier.sources.workspace import fresh_location
from atelier.streaming import booking as booking_stream
from atelier.streaming import changes, intake, movements as movements_stream, no_shows
from atelier.streaming import revenue as revenue_stream


# Catalog -------------------------------------------------------------------


def dress_turnaround(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Days between a dress's return and its next pickup, per category."""
    s = Salon(spark, base_dir)
    return catalog.dress_turnaround(s.rentals, s.dresses, run.buffer_days)


def filter_dresses(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Dresses within the price band and in the run's search categories."""
    return catalog.filter_dresses(Salon(spark, base_dir).dresses, run.price, run.search_categories, run.band)


def label_dress_age(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Every dress labelled by how recently it arrived."""
    return catalog.label_dress_age(Salon(spark, base_dir).dresses, run.today)


def rank_dresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dresses numbered newest first within each category."""
    return catalog.rank_dresses(Salon(spark, base_dir).dresses)


def search_dresses(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """The catalog search in the run's categories."""
    return catalog.search_dresses(Salon(spark, base_dir).dresses, run.price, run.search_categories, run.today, run.band)


def dresses_in_buffer(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Dresses a booked wedding blocks on the wanted date."""
    s = Salon(spark, base_dir)
    return catalog.dresses_in_buffer(s.rentals, s.brides, s.dresses, run.wanted_date, run.buffer_days)


def overused_dresses(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Dresses retired after too many bookings."""
    return catalog.overused_dresses(Salon(spark, base_dir).rentals, run.max_uses)


def available_dresses(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """The salon's dress search over every category: near the price, free and not retired."""
    s = Salon(spark, base_dir)
    return catalog.available_dresses(
        s.dresses, s.rentals, s.brides, run.wanted_date, run.price, (), run.today, run.band, run.buffer_days, run.max_uses
    )


def available_dresses_by_status(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Offered dresses per category and age label."""
    return catalog.available_dresses_by_status(available_dresses(spark, base_dir, run))


def dress_next_free_date(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """For every dress, when it can be rented again and whether it is retired."""
    s = Salon(spark, base_dir)
    return catalog.dress_next_free_date(s.dresses, s.rentals, s.brides, run.buffer_days, run.max_uses)


def substitute_dresses(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """A free dress for every upcoming rental whose own is still blocked by another wedding."""
    s = Salon(spark, base_dir)
    return substitutes.substitute_dresses(s.rentals, s.brides, s.dresses, run.today, run.band, run.buffer_days, run.max_uses)


def dress_copies_needed(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """The copies each dress needs to serve all its weddings, and the copy that serves each rental."""
    s = Salon(spark, base_dir)
    return copies.dress_copies_needed(s.rentals, s.brides, run.buffer_days)


def category_catalog_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog size, prices and newest arrival per category."""
    return catalog.category_catalog_summary(Salon(spark, base_dir).dresses)


# Revenue -------------------------------------------------------------------


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by wedding month, all years pooled."""
    s = Salon(spark, base_dir)
    return revenue.monthly_revenue(s.rentals, s.dresses, s.brides)


def revenue_report(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """The revenue sentence for each of the run's month numbers."""
    return revenue.revenue_report(run.revenue_months, monthly_revenue(spark, base_dir))


def revenue_by_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and paid revenue per wedding year and month."""
    s = Salon(spark, base_dir)
    return revenue.revenue_by_year_month(s.rentals, s.dresses, s.brides)


def revenue_by_studio_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per studio and wedding month."""
    s = Salon(spark, base_dir)
    return revenue.revenue_by_studio_month(s.rentals, s.dresses, s.brides)


def revenue_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by studio, category and wedding month, with all subtotals."""
    s = Salon(spark, base_dir)
    return revenue.revenue_drilldown(s.rentals, s.dresses, s.brides)


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per dress category and wedding year."""
    s = Salon(spark, base_dir)
    return revenue.revenue_by_category(s.rentals, s.dresses, s.brides)


def top_dresses_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred dresses that earned the most."""
    s = Salon(spark, base_dir)
    return revenue.top_dresses_by_revenue(s.rentals, s.dresses)


def unpaid_balance_by_bride(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brides with unpaid rentals and the catalog value owed."""
    s = Salon(spark, base_dir)
    return revenue.unpaid_balance_by_bride(s.rentals, s.dresses, s.brides)


# Daily movements -------------------------------------------------------------


def pickups_due(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Today's pickups."""
    s = Salon(spark, base_dir)
    return movements.pickups_due(s.brides, s.rentals, s.appointments, run.today)


def overdue_returns(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Dresses not back although the wedding is past."""
    s = Salon(spark, base_dir)
    return movements.overdue_returns(s.brides, s.rentals, run.today, run.overdue_min_days)


def daily_movements(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """The floor manager's daily list, also registered as the SQL view ``daily_movements``."""
    s = Salon(spark, base_dir)
    listing = movements.daily_movements(s.brides, s.rentals, s.appointments, run.today, run.overdue_min_days)
    listing.createOrReplaceTempView("daily_movements")
    return listing


def daily_movements_backfill(
    spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN, out: str | None = None
) -> DataFrame:
    """The daily list for every day of the run's backfill range, one partition per day."""
    s = Salon(spark, base_dir)
    target = out or fresh_location(spark, "daily-movements")
    return movements.daily_movements_backfill(
        s.brides, s.rentals, s.appointments, run.backfill_from, run.backfill_to, target, run.overdue_min_days
    )


def overdue_unpaid_rentals(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Overdue rentals not marked paid."""
    s = Salon(spark, base_dir)
    return movements.overdue_unpaid_rentals(s.brides, s.rentals, run.today, run.overdue_min_days)


def rental_status(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Every rental's lifecycle state."""
    s = Salon(spark, base_dir)
    return movements.rental_status(s.brides, s.rentals, run.today)


def return_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return delays after the wedding, per wedding month."""
    s = Salon(spark, base_dir)
    return movements.return_lateness(s.brides, s.rentals)


# Alteration routing ------------------------------------------------------------


def classify_alteration_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every incoming request with its job type."""
    return routing.classify_requests(Salon(spark, base_dir).alteration_requests)


def rejected_alteration_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming requests no rule classifies, with the reason."""
    return routing.rejected_requests(Salon(spark, base_dir).alteration_requests)


def seamstress_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs held by every seamstress."""
    s = Salon(spark, base_dir)
    return routing.seamstress_workload(s.seamstresses, s.alterations)


def least_loaded_seamstress(spark: SparkSession, base_dir: str) -> DataFrame:
    """The least-loaded seamstress of each skill."""
    s = Salon(spark, base_dir)
    return routing.least_loaded_seamstress(s.seamstresses, s.alterations)


def seamstress_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open alteration jobs per seamstress."""
    s = Salon(spark, base_dir)
    return routing.seamstress_backlog(s.seamstresses, s.alterations, s.alteration_completions)


def cover_seamstress_leave(
    spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN, out: str | None = None
) -> DataFrame:
    """Hand the open jobs of ``run.away_seamstress_id`` to colleagues; writes the updated alterations."""
    s = Salon(spark, base_dir)
    target = out or fresh_location(spark, "leave")
    handed = routing.cover_leave(s.seamstresses, s.alterations, s.alteration_completions, run.away_seamstress_id)
    stored = _save(handed, f"{target}/handed")
    _save(routing.reassigned(s.alterations, stored), f"{target}/alterations", ALTERATIONS)
    return stored


def rebalance_alterations(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Level the open jobs within each skill with as few handovers as possible; writes the updated alterations."""
    s = Salon(spark, base_dir)
    target = out or fresh_location(spark, "rebalanced")
    stored = _save(rebalancing.rebalance_alterations(s.seamstresses, s.alterations, s.alteration_completions), f"{target}/handed")
    _save(routing.reassigned(s.alterations, stored.withColumnRenamed("to_id", "seamstress_id")), f"{target}/alterations", ALTERATIONS)
    return stored


def skill_load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """How evenly work is spread within each skill."""
    s = Salon(spark, base_dir)
    return routing.skill_load_summary(s.seamstresses, s.alterations)


def alteration_type_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged jobs whose stored type disagrees with the rule."""
    return routing.alteration_type_audit(Salon(spark, base_dir).alterations)


def late_alteration_requests(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Requests that reached the feed more than two days after logging."""
    return routing.late_requests(Salon(spark, base_dir).alteration_requests, run.late_after_hours)


def assign_alterations(
    spark: SparkSession, base_dir: str, out: str | None = None, on_invalid: str = "skip"
) -> DataFrame:
    """Assign the request batch and write its outputs; returns the assigned requests.

    Writes, under ``out`` (a new location by default): ``assigned`` (the
    batch's rows), ``rejected`` (with reasons) and ``alterations`` (history
    plus the assigned rows, never over the input table). With
    ``on_invalid="fail"`` a batch with any rejected request raises before
    anything is written.
    """
    s = Salon(spark, base_dir)
    target = out or fresh_location(spark, "assignment")
    assigned, rejected = routing.assign_batch(
        s.alteration_requests, s.seamstresses, routing.history_loads(s.alterations), on_invalid=on_invalid
    )
    stored = _save(assigned, f"{target}/assigned")
    rejected.write.mode("errorifexists").parquet(f"{target}/rejected")
    _save(routing.merge_assigned(s.alterations, stored), f"{target}/alterations", ALTERATIONS)
    return stored


def workload_after_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each seamstress's jobs before and after the batch."""
    s = Salon(spark, base_dir)
    assigned = routing.assign_alterations(s.alteration_requests, s.alterations, s.seamstresses)
    return routing.workload_after_assignment(s.seamstresses, s.alterations, assigned)


def merge_assigned_alterations(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The alterations table with the batch upserted, written anew and read back."""
    s = Salon(spark, base_dir)
    assigned = routing.assign_alterations(s.alteration_requests, s.alterations, s.seamstresses)
    merged = routing.merge_assigned(s.alterations, assigned)
    return _save(merged, out or fresh_location(spark, "alterations"), ALTERATIONS)


def alteration_schedule(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """A working day for every open alteration job, those of the intake feed included."""
    s = Salon(spark, base_dir)
    assigned = routing.assign_alterations(s.alteration_requests, s.alterations, s.seamstresses)
    jobs = schedule.open_jobs(routing.merge_assigned(s.alterations, assigned), s.alteration_completions, s.seamstresses)
    return schedule.alteration_schedule(jobs, s.brides, run.today, lead_days=run.lead_days)


# Calendar ---------------------------------------------------------------------


def calendar_history(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Every state that each appointment slot has had, written anew and read back."""
    s = Salon(spark, base_dir)
    return _save(history.calendar_history(s.appointments, s.table("appointment_changes")), out or fresh_location(spark, "history"))


def purge_old_appointments(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Slots that survive the weekly purge."""
    return calendar.purge_old_appointments(Salon(spark, base_dir).appointments, run.as_of, run.keep_days)


def calendar_window(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Each studio's slot generation window."""
    return calendar.calendar_window(Salon(spark, base_dir).appointments, run.as_of, run.keep_days)


def generate_appointment_slots(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """The free slots each studio's calendar is missing."""
    return calendar.generate_appointment_slots(Salon(spark, base_dir).appointments, run.as_of, run.keep_days)


def refresh_appointment_calendar(
    spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN, out: str | None = None
) -> DataFrame:
    """The daily calendar upkeep, written to a new location and read back."""
    refreshed = calendar.refresh_appointment_calendar(Salon(spark, base_dir).appointments, run.as_of, run.keep_days)
    return _save(refreshed, out or fresh_location(spark, "calendar"), APPOINTMENTS)


def refresh_calendar_until(
    spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN, out: str | None = None
) -> DataFrame:
    """The calendar upkeep with every studio open up to ``run.calendar_until`` (without one, two months ahead)."""
    appointments = Salon(spark, base_dir).appointments
    refreshed = calendar.refresh_appointment_calendar(appointments, run.as_of, run.keep_days, run.calendar_until)
    return _save(refreshed, out or fresh_location(spark, "calendar"), APPOINTMENTS)


def save_snapshot(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN, out: str | None = None) -> DataFrame:
    """The refreshed calendar persisted to a fresh location and returned as read back."""
    return refresh_appointment_calendar(spark, base_dir, run, out)


def studio_day_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slots, bookings, pickups and fittings per studio and day."""
    return calendar.studio_day_utilization(Salon(spark, base_dir).appointments)


def turn_id_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slot ids handed out more than once."""
    return calendar.turn_id_collisions(Salon(spark, base_dir).appointments)


def calendar_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days that break the opening rules."""
    return calendar.calendar_anomalies(Salon(spark, base_dir).appointments)


# Pickup booking -----------------------------------------------------------------


def pickup_targets(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Each bride's target pickup date."""
    return booking.pickup_targets(Salon(spark, base_dir).brides, run.lead_days)


def pending_brides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brides without a pickup appointment."""
    s = Salon(spark, base_dir)
    return booking.pending_brides(s.brides, s.appointments)


def first_free_slot(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Each bride's earliest free slot on or after her target, reserving nothing."""
    s = Salon(spark, base_dir)
    return booking.first_free_slot(s.brides, s.appointments, run.lead_days)


def calendar_extension(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Slots each studio needs to reach its brides' latest target."""
    s = Salon(spark, base_dir)
    return booking.calendar_extension(s.brides, s.appointments, run.lead_days)


BOOKING_COLUMNS = ["bride_id", "studio_id", "target_date", "turn_date", "turn_minute", "generated"]


def _store_bookings(spark: SparkSession, appointments: DataFrame, run: DailyRun, out: str | None, booked: DataFrame) -> DataFrame:
    """Write the bookings and the calendar that follows from them; returns the bookings as stored."""
    target = out or fresh_location(spark, "pickups")
    stored = _save(booked.select(*BOOKING_COLUMNS), f"{target}/bookings")
    start = booking.extension_start(stored, appointments, run.today)
    _save(booking.apply_bookings(appointments, stored, start), f"{target}/calendar", APPOINTMENTS)
    return stored


def book_pickup(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN, out: str | None = None) -> DataFrame:
    """Book the pending bride with the latest target; writes the updated calendar."""
    s = Salon(spark, base_dir)
    request = booking.latest_request(s.brides, s.appointments, run.lead_days)
    return _store_bookings(spark, s.appointments, run, out, booking.book_one(request, s.appointments, run.today)[0])


def book_chosen_pickup(
    spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN, out: str | None = None
) -> DataFrame:
    """Book the bride the front desk names (``run.bride_id``); writes the updated calendar."""
    s = Salon(spark, base_dir)
    request = booking.chosen_request(s.brides, run.bride_id, run.lead_days)
    return _store_bookings(spark, s.appointments, run, out, booking.book_one(request, s.appointments, run.today)[0])


def book_all_pickups(
    spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN, out: str | None = None
) -> DataFrame:
    """Book every pending bride with an upcoming wedding; writes the updated calendar."""
    s = Salon(spark, base_dir)
    requests = booking.upcoming_requests(s.brides, s.appointments, run.as_of, run.lead_days)
    return _store_bookings(spark, s.appointments, run, out, booking.book_requests(requests, s.appointments, run.today)[0]).drop("generated")


def move_up_pickups(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN, out: str | None = None) -> DataFrame:
    """Fill slots that were given up with later pickups, from ``run.moves_from``; writes the updated calendar."""
    s = Salon(spark, base_dir)
    target = out or fresh_location(spark, "moved-up")
    slots = changes.calendar_after(s.appointments, s.table("appointment_changes"))
    stored = _save(moves.move_up_pickups(slots, s.brides, run.moves_from or run.today, run.lead_days), f"{target}/moves")
    _save(moves.calendar_after_moves(slots, stored), f"{target}/calendar", APPOINTMENTS)
    return stored


def pickup_demand_forecast(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Expected handovers per studio for the 8 weeks before the run's and the 4 from it on."""
    s = Salon(spark, base_dir)
    sunday = run.today - dt.timedelta(days=run.today.isoweekday() % 7)
    return forecast.pickup_demand_forecast(s.brides, s.rentals, run.today, sunday - dt.timedelta(weeks=8))


def nightly_studio_run(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN, out: str | None = None) -> DataFrame:
    """The chain's nightly job; returns each studio's figures for the day.

    Refreshes the calendar, books pending pickups in it, lists the day's movements
    and assigns new alterations. Writes, under ``out`` (a new location by default),
    ``calendar``, ``bookings``, ``movements`` and, in ``fixes``, ``alterations``,
    ``assigned`` and ``rejected``.
    """
    s = Salon(spark, base_dir)
    target = out or fresh_location(spark, "nightly")
    refreshed = refresh_appointment_calendar(spark, base_dir, run, f"{target}/refreshed")
    requests = booking.upcoming_requests(s.brides, refreshed, run.as_of, run.lead_days)
    booked = _store_bookings(spark, refreshed, run, target, booking.book_requests(requests, refreshed, run.today)[0])
    slots = spark.read.schema(APPOINTMENTS).parquet(f"{target}/calendar")
    listed = _save(movements.daily_movements(s.brides, s.rentals, slots, run.today, run.overdue_min_days), f"{target}/movements")
    assigned = assign_alterations(spark, base_dir, f"{target}/fixes")
    named = s.alteration_requests.select("fix_id", "bride_id").distinct()
    rejected = spark.read.parquet(f"{target}/fixes/rejected").select("fix_id").join(named, "fix_id")
    return nightly.studio_figures(s.brides, s.appointments, slots, booked, listed, assigned, rejected)


def studio_pickup_capacity(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Pending pickups against free slots per studio and week."""
    s = Salon(spark, base_dir)
    return booking.studio_pickup_capacity(s.brides, s.appointments, run.as_of, run.lead_days)


def duplicate_pickups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brides holding more than one pickup."""
    return booking.duplicate_pickups(Salon(spark, base_dir).appointments)


def pickup_lead_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between each pickup and the wedding."""
    s = Salon(spark, base_dir)
    return booking.pickup_lead_days(s.appointments, s.brides)


def wedding_readiness(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """What every upcoming wedding still lacks."""
    s = Salon(spark, base_dir)
    return weddings.wedding_readiness(
        s.brides, s.rentals, s.alterations, s.alteration_completions, s.appointments, run.today
    )


# Sources, quality and estimates ---------------------------------------------------


def load_salon_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open and register all tables; report their row and key counts."""
    return inventory.load_salon_tables(spark, base_dir)


def ingest_rentals(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the curated and quarantined rentals; returns the curated table."""
    s = Salon(spark, base_dir)
    target = out or fresh_location(spark, "rentals")
    return ingest.ingest_rentals(s.rentals, s.dresses, f"{target}/curated", f"{target}/quarantine")


def rental_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rentals ingestion rejects, with the first rule each breaks."""
    s = Salon(spark, base_dir)
    return ingest.rental_quarantine(ingest.rental_checks(s.rentals, s.dresses))


def duplicate_bride_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brides registered twice under different ids."""
    return quality.duplicate_bride_registrations(Salon(spark, base_dir).brides)


def merge_bride_registrations(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Fold repeated registrations into one and move everything to the id that stays.

    Writes the five tables, and ``folded_brides`` with who went to whom, to a new
    folder that other jobs can read; returns what every remaining bride has there.
    """
    s = Salon(spark, base_dir)
    target = out or fresh_location(spark, "registrations")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.mode("errorifexists").parquet(f"{target}/{name}.parquet")
        return spark.read.schema(table.schema).parquet(f"{target}/{name}.parquet")

    folded = written(registrations.folded_brides(s.brides), "folded_brides")
    brides = written(registrations.merged_brides(s.brides, folded), "brides")
    row_ids = {"rentals": "rental_id", "alterations": "fix_id", "alteration_requests": "fix_id", "appointments": "turn_id"}
    moved = [written(registrations.with_kept_ids(s.table(name), folded, row_id), name) for name, row_id in row_ids.items()]
    return registrations.registration_summary(brides, folded, *moved)


def seamstress_skill_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seamstresses whose stored skill matches no job type."""
    s = Salon(spark, base_dir)
    return quality.seamstress_skill_anomalies(s.seamstresses, s.alterations)


def approx_distinct_brides_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct renting brides per wedding month."""
    s = Salon(spark, base_dir)
    return estimates.approx_distinct_brides_by_month(s.rentals, s.brides)


def approx_price_quantiles_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated price quartiles per category."""
    return estimates.approx_price_quantiles_by_category(Salon(spark, base_dir).dresses)


def approx_top_rented_dresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dresses with at least half a percent of all bookings."""
    return estimates.approx_top_rented_dresses(Salon(spark, base_dir).rentals)


def approx_workload_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated workload percentiles per skill."""
    s = Salon(spark, base_dir)
    return estimates.approx_workload_percentiles(s.seamstresses, s.alterations)


def approx_returning_brides(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Estimated brides, and returning ones, of the year up to each month; stores the daily summaries they rest on."""
    daily = returning.daily_bookers(Salon(spark, base_dir).rentals)
    stored = _save(daily, f"{out or fresh_location(spark, 'bookers')}/days")
    return returning.returning_brides(stored, returning.trailing_years(stored)).select("year", "month", "brides_est", "returning_est")


def audit_sample_rentals(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """A reproducible 1% sample of rentals per studio."""
    s = Salon(spark, base_dir)
    return estimates.audit_sample_rentals(s.rentals, s.brides, run.sample_fraction, run.sample_seed)


def register_sql_functions(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN) -> DataFrame:
    """Register the SQL functions and view, then run the available-dress search through SQL."""
    s = Salon(spark, base_dir)
    _register(spark, s.dresses, s.rentals, s.brides, s.appointments, run.as_of)
    return spark.sql(
        "SELECT * FROM available_dresses(DATE'{}', NULL, NULL, NULL, {}, DATE'{}')".format(
            run.wanted_date.isoformat(), int(run.price), run.today.isoformat()
        )
    )


# Streams ----------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, label: str, folder: str | None) -> tuple[str, str]:
    """Output and checkpoint folders: those of an earlier run in ``folder``, which then continues, or new ones."""
    root = folder or fresh_location(spark, label)
    return f"{root}/out", f"{root}/checkpoint"


def stream_assign_alterations(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Assign the intake feed as it arrives; returns every assignment once the feed is read."""
    s = Salon(spark, base_dir)
    out, ckpt = _stream_dirs(spark, "assign-stream", folder)
    feed, glob = feed_location(spark, base_dir, "alteration_requests")
    return intake.stream_assign_alterations(spark, feed, s.alterations, s.seamstresses, out, ckpt, glob=glob)


def stream_intake_daily_counts(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Requests per logged day and type, from the intake feed."""
    out, ckpt = _stream_dirs(spark, "intake-counts", folder)
    feed, glob = feed_location(spark, base_dir, "alteration_requests")
    return intake.stream_intake_daily_counts(spark, feed, out, ckpt, glob=glob)


def stream_late_requests(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN, folder: str | None = None) -> DataFrame:
    """Alerts for late requests, appended as the feed arrives."""
    out, ckpt = _stream_dirs(spark, "late-requests", folder)
    feed, glob = feed_location(spark, base_dir, "alteration_requests")
    return intake.stream_late_requests(spark, feed, out, ckpt, glob=glob, hours=run.late_after_hours)


def stream_rental_revenue(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Revenue per wedding month, kept current from the rentals feed."""
    s = Salon(spark, base_dir)
    out, ckpt = _stream_dirs(spark, "rental-revenue", folder)
    feed, glob = feed_location(spark, base_dir, "rentals")
    return revenue_stream.stream_rental_revenue(spark, feed, s.dresses, s.brides, out, ckpt, glob=glob)


def stream_pickup_booking(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN, folder: str | None = None) -> DataFrame:
    """Pickups booked as brides register."""
    s = Salon(spark, base_dir)
    out, ckpt = _stream_dirs(spark, "pickup-stream", folder)
    feed, glob = feed_location(spark, base_dir, "brides")
    return booking_stream.stream_pickup_booking(
        spark, feed, s.appointments, run.as_of, out, ckpt, glob=glob, lead_days=run.lead_days
    )


def stream_daily_movements(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN, folder: str | None = None) -> DataFrame:
    """The floor list kept live from bookings, calendar changes and handovers."""
    s = Salon(spark, base_dir)
    out, ckpt = _stream_dirs(spark, "movements-stream", folder)
    feeds = {name: feed_location(spark, base_dir, name) for name in ("rentals", "appointment_changes", "rental_events")}
    return movements_stream.stream_daily_movements(spark, feeds, s.brides, s.appointments, run.as_of, out, ckpt)


def stream_pickup_no_shows(spark: SparkSession, base_dir: str, run: DailyRun = SNAPSHOT_RUN, folder: str | None = None) -> DataFrame:
    """Alerts for brides who missed their pickup on the run's day or later."""
    s = Salon(spark, base_dir)
    out, ckpt = _stream_dirs(spark, "no-shows", folder)
    feeds = {name: feed_location(spark, base_dir, name) for name in ("appointment_changes", "rental_events")}
    return no_shows.stream_pickup_no_shows(spark, feeds, s.appointments, s.rentals, run.today, out, ckpt)


def stream_rental_handovers(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The rentals table, kept current as dresses are collected and returned."""
    s = Salon(spark, base_dir)
    out, ckpt = _stream_dirs(spark, "handovers", folder)
    feed, glob = feed_location(spark, base_dir, "rental_events")
    return changes.stream_rental_handovers(spark, feed, s.rentals, out, ckpt, glob=glob)


def stream_calendar_changes(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The calendar, kept current as slots are booked, moved and freed."""
    s = Salon(spark, base_dir)
    out, ckpt = _stream_dirs(spark, "calendar-changes", folder)
    feed, glob = feed_location(spark, base_dir, "appointment_changes")
    return changes.stream_calendar_changes(spark, feed, s.appointments, out, ckpt, glob=glob)
