"""Row sets several jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.operators.sequencing import dedupe_copies


def distinct_rentals(rentals: DataFrame) -> DataFrame:
    """One row per booking: repeated rows of a rental are identical copies.

    Project the needed columns (with ``rental_id``) first: the copies stay
    identical, and the scan reads only those columns.
    """
    return dedupe_copies(rentals, "rental_id")


def brides_with_event(brides: DataFrame, *columns: str) -> DataFrame:
    """Brides whose wedding date is known, with ``bride_id``, ``event_date`` and ``columns``."""
    return brides.where(F.col("event_date").isNotNull()).select("bride_id", "event_date", *columns)


def kept_rental_counts(
    rentals: DataFrame,
    dresses: DataFrame,
    brides: DataFrame,
    keys: list[str],
    bride_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Distinct rentals of catalog dresses by brides with a known wedding, counted per dress.

    Returns ``keys`` (any of the rental columns, ``year`` and ``month`` of the
    wedding, or ``bride_columns``), ``dress_id``, ``n`` (the number of rentals)
    and the dress's ``category_id`` and ``dress_price``. Counting per dress
    before attaching the catalog means a heavily rented dress reaches the
    dress join as one row per group instead of one row per booking.
    """
    wanted = ["rental_id", "bride_id", "dress_id"] + (["paid"] if "paid" in keys else [])
    rows = (
        distinct_rentals(rentals.select(*wanted))
        .join(brides_with_event(brides, *bride_columns), "bride_id")
        .withColumn("year", F.year("event_date"))
        .withColumn("month", F.month("event_date"))
    )
    counts = rows.groupBy(*keys, "dress_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(dresses.select("dress_id", "category_id", "dress_price"), "dress_id")


def left_join_nullable(left: DataFrame, right: DataFrame, key: str, spread_by: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING ``key``, with NULL keys spread over the tasks.

    Rows whose key is NULL can match nothing, but would all hash into one
    partition. Each gets a key of its own from ``spread_by`` instead, which no
    row of ``right`` can have.
    """
    own = F.coalesce(F.col(key).cast("string"), F.concat(F.lit("none "), F.col(spread_by).cast("string")))
    found = right.select(F.col(key).cast("string").alias("_key"), *[c for c in right.columns if c != key])
    return left.withColumn("_key", own).join(found, "_key", "left").drop("_key")
