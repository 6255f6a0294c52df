"""Curating the raw rentals feed.

The feed repeats some bookings as identical copies and carries a few bookings
that cannot be right. Ingestion keeps one row per booking and splits the rest
into a curated table and a quarantine table that names the first rule each
rejected booking breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.operators.sequencing import dedupe_copies
from atelier.sources.schemas import RENTALS

RENTAL_COLUMNS = ["rental_id", "bride_id", "dress_id", "paid", "taken_on", "returned_on", "booked_at"]
QUARANTINE_COLUMNS = ["rental_id", "bride_id", "dress_id", "taken_on", "returned_on", "reason"]


def rental_checks(rentals: DataFrame, dresses: DataFrame) -> DataFrame:
    """Distinct rentals with ``reason``: the first rule broken, NULL for a good booking.

    The catalog check is a left join against the distinct catalog ids; adaptive
    execution splits the partition of a heavily rented dress if it is skewed.
    """
    catalog = dresses.select("dress_id").distinct().withColumn("_in_catalog", F.lit(True))
    taken, returned = F.col("taken_on"), F.col("returned_on")
    reason = (
        F.when(F.col("bride_id").isNull(), F.lit("missing_bride"))
        .when(F.col("_in_catalog").isNull(), F.lit("unknown_dress"))
        .when(returned.isNotNull() & taken.isNull(), F.lit("returned_not_taken"))
        .when(returned < taken, F.lit("returned_before_taken"))
    )
    return (
        dedupe_copies(rentals.select(*RENTAL_COLUMNS), "rental_id")
        .join(catalog, "dress_id", "left")
        .withColumn("reason", reason)
        .select(*RENTAL_COLUMNS, "reason")
    )


def curated_rentals(checked: DataFrame) -> DataFrame:
    """The good bookings of :func:`rental_checks`, with the rentals columns unchanged."""
    return checked.where(F.col("reason").isNull()).select(*RENTAL_COLUMNS)


def rental_quarantine(checked: DataFrame) -> DataFrame:
    """The rejected bookings of :func:`rental_checks`, each with its reason."""
    return checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_rentals(rentals: DataFrame, dresses: DataFrame, curated_path: str, quarantine_path: str) -> DataFrame:
    """Write the curated and quarantined rentals to new locations; return the curated table.

    Neither location may exist yet: ingestion never replaces a table. Every
    step is deterministic, so rerunning over the same feed (into new
    locations) writes the same tables. The checks are computed once and both
    outputs are split from them in one pass: the check column is written as a
    partition of one staging table next to the curated location.
    """
    spark = rentals.sparkSession
    staged = f"{curated_path.rstrip('/')}_checked"
    outcome = F.when(F.col("reason").isNull(), F.lit("curated")).otherwise(F.lit("quarantined"))
    rental_checks(rentals, dresses).withColumn("outcome", outcome).write.mode("errorifexists").partitionBy(
        "outcome"
    ).parquet(staged)
    stored = spark.read.parquet(staged)
    curated_rentals(stored.where(F.col("outcome") == "curated")).write.mode("errorifexists").parquet(curated_path)
    rental_quarantine(stored.where(F.col("outcome") == "quarantined")).write.mode("errorifexists").parquet(
        quarantine_path
    )
    return spark.read.schema(RENTALS).parquet(curated_path)


INGEST_RENTALS_SQL = """
SELECT DISTINCT * FROM rentals
WHERE bride_id IS NOT NULL AND dress_id IN (SELECT dress_id FROM dresses)
  AND NOT (returned_on IS NOT NULL AND taken_on IS NULL)
  AND NOT coalesce(returned_on < taken_on, false)
"""

RENTAL_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT DISTINCT rental_id, bride_id, dress_id, taken_on, returned_on,
    CASE WHEN bride_id IS NULL THEN 'missing_bride'
         WHEN dress_id NOT IN (SELECT dress_id FROM dresses) THEN 'unknown_dress'
         WHEN returned_on IS NOT NULL AND taken_on IS NULL THEN 'returned_not_taken'
         WHEN returned_on < taken_on THEN 'returned_before_taken' END AS reason
  FROM rentals
) WHERE reason IS NOT NULL
"""
