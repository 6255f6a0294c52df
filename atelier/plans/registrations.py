"""Folding brides registered under several ids into one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.plans.common import left_join_nullable
from atelier.plans.quality import duplicate_bride_registrations


def folded_brides(brides: DataFrame) -> DataFrame:
    """``bride_id, kept_id`` for every bride whose registration goes to an earlier id."""
    return duplicate_bride_registrations(brides).select("bride_id", F.col("duplicate_of").alias("kept_id"))


def merged_brides(brides: DataFrame, folded: DataFrame) -> DataFrame:
    """The registrations that stay. One without a wedding day takes that of the lowest folded id that has one."""
    known = brides.select("bride_id", F.col("event_date").alias("_day")).where("_day IS NOT NULL")
    days = folded.join(known, "bride_id").groupBy(F.col("kept_id").alias("bride_id")).agg(F.min_by("_day", "bride_id").alias("_day"))
    day = F.coalesce("event_date", "_day").alias("event_date")
    return brides.join(folded, "bride_id", "left_anti").join(days, "bride_id", "left").select([day if c == "event_date" else c for c in brides.columns])


def with_kept_ids(table: DataFrame, folded: DataFrame, row_id: str) -> DataFrame:
    """``table`` with folded bride ids replaced; NULL and unknown ids stay, and no row is lost."""
    kept = F.coalesce("kept_id", "bride_id").alias("bride_id")
    return left_join_nullable(table, folded, "bride_id", spread_by=row_id).select([kept if c == "bride_id" else c for c in table.columns])


def registration_summary(
    brides: DataFrame, folded: DataFrame, rentals: DataFrame, alterations: DataFrame, requests: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Per bride of the merged tables: how many registrations, rentals, alterations, requests and appointments there are now."""

    def per_bride(table: DataFrame, name: str) -> DataFrame:
        return table.where(F.col("bride_id").isNotNull()).groupBy("bride_id").agg(F.count(F.lit(1)).alias(name))

    counts = [
        folded.groupBy(F.col("kept_id").alias("bride_id")).agg(F.count(F.lit(1)).alias("registrations")),
        per_bride(rentals.select("rental_id", "bride_id").distinct(), "rentals"),
        per_bride(alterations, "alterations"),
        per_bride(requests.select("fix_id", "bride_id").distinct(), "requests"),
        per_bride(appointments, "appointments"),
    ]
    found = brides.select("bride_id", "studio_id", "event_date")
    for count in counts:
        found = found.join(count, "bride_id", "left")
    names = ["registrations", "rentals", "alterations", "requests", "appointments"]
    return found.fillna(0, names).withColumn("registrations", F.col("registrations") + 1)


# DuckDB statement computing the same summary from the tables before the merge.
MERGE_BRIDE_REGISTRATIONS_SQL = """
WITH keyed AS (
  SELECT *, lower(upper(trim(regexp_replace(bride_name, '\\s+', ' ', 'g')))) AS name, regexp_replace(bride_phone, '[^0-9]', '', 'g') AS phone FROM brides
), members AS (
  SELECT bride_id, studio_id, event_date,
    CASE WHEN name IS NULL OR phone IS NULL THEN bride_id ELSE min(bride_id) OVER (PARTITION BY name, phone) END AS kept
  FROM keyed
), per_bride AS (
  SELECT m.*,
    (SELECT count(DISTINCT rental_id) FROM rentals r WHERE r.bride_id = m.bride_id) AS rentals,
    (SELECT count(*) FROM alterations a WHERE a.bride_id = m.bride_id) AS alterations,
    (SELECT count(DISTINCT fix_id) FROM alteration_requests q WHERE q.bride_id = m.bride_id) AS requests,
    (SELECT count(*) FROM appointments t WHERE t.bride_id = m.bride_id) AS appointments
  FROM members m
)
SELECT kept AS bride_id, max(studio_id) FILTER (WHERE bride_id = kept) AS studio_id, arg_min(event_date, bride_id) FILTER (WHERE event_date IS NOT NULL) AS event_date,
  count(*) AS registrations, CAST(sum(rentals) AS BIGINT) AS rentals, CAST(sum(alterations) AS BIGINT) AS alterations,
  CAST(sum(requests) AS BIGINT) AS requests, CAST(sum(appointments) AS BIGINT) AS appointments
FROM per_bride GROUP BY kept
"""
