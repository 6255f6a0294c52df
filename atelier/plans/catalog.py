"""Catalog search: price band, newest-first ranking, age labels, availability.

A dress is offered for a wanted date when it is near the requested price and
neither still inside the 15-day cleaning buffer after a booked wedding nor
retired after too many bookings. Ranks are given before unavailable dresses are
removed, so the numbers the studio sees can have gaps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.functions.rules import arrival_status, months_since
from atelier.operators.sequencing import sequence_within
from atelier.plans.common import brides_with_event, distinct_rentals, left_join_nullable

DRESS_COLUMNS = ["dress_id", "category_id", "dress_name", "dress_price", "arrived_on"]
SEARCH_COLUMNS = ["category_id", "recency_rank", "dress_id", "dress_name", "dress_price", "arrival_status"]


def filter_dresses(
    dresses: DataFrame, price: int, categories: Sequence[int] = (), band: int = 1000
) -> DataFrame:
    """Dresses priced within ``price ± band`` (ends included) and in ``categories``.

    An empty category list means every category, a NULL one included. A NULL
    price never qualifies. Both tests are plain predicates, so they reach the
    Parquet scan as pushed filters.
    """
    if price is None:
        return dresses.select(*DRESS_COLUMNS).where(F.lit(False))
    cond = F.col("dress_price").between(price - band, price + band)
    wanted = [c for c in categories if c is not None]
    if categories:
        cond = cond & F.col("category_id").isin(wanted) if wanted else F.lit(False)
    return dresses.select(*DRESS_COLUMNS).where(cond)


def label_dress_age(dresses: DataFrame, as_of: dt.date) -> DataFrame:
    """``dress_id, arrived_on, age_months, arrival_status`` for every dress."""
    age = months_since(F.col("arrived_on"), as_of)
    return dresses.select(
        "dress_id",
        "arrived_on",
        age.cast("int").alias("age_months"),
        arrival_status(age).alias("arrival_status"),
    )


def _newest_first_key():
    # Ascending key for "arrived_on descending, unknown dates last".
    return F.coalesce(-F.unix_date("arrived_on").cast("long"), F.lit(2**40))


def with_recency_rank(dresses: DataFrame) -> DataFrame:
    """Add ``recency_rank``: 1, 2, ... per category, newest arrival first, ties by id."""
    keyed = dresses.withColumn("_newest", _newest_first_key())
    return sequence_within(keyed, ["category_id"], ["_newest"], "dress_id", name="recency_rank").select(
        *dresses.columns, F.col("recency_rank").cast("int")
    )


def rank_dresses(dresses: DataFrame) -> DataFrame:
    """``category_id, recency_rank, dress_id, arrived_on`` for every dress."""
    return with_recency_rank(dresses.select("dress_id", "category_id", "arrived_on")).select(
        "category_id", "recency_rank", "dress_id", "arrived_on"
    )


def search_dresses(
    dresses: DataFrame,
    price: int,
    categories: Sequence[int],
    as_of: dt.date,
    band: int = 1000,
) -> DataFrame:
    """The catalog search: filter, rank among the matches, label by age."""
    found = with_recency_rank(filter_dresses(dresses, price, categories, band))
    age = months_since(F.col("arrived_on"), as_of)
    return found.withColumn("arrival_status", arrival_status(age)).select(*SEARCH_COLUMNS)


def dress_uses(rentals: DataFrame) -> DataFrame:
    """``dress_id, uses``: distinct bookings per dress, whoever the bride."""
    return (
        rentals.select("dress_id", "rental_id")
        .distinct()
        .groupBy("dress_id")
        .agg(F.count(F.lit(1)).alias("uses"))
    )


def overused_dresses(rentals: DataFrame, max_uses: int = 3) -> DataFrame:
    """Dresses retired for use: more than ``max_uses`` distinct bookings."""
    return dress_uses(rentals).where(F.col("uses") > max_uses)


def dresses_in_buffer(
    rentals: DataFrame,
    brides: DataFrame,
    dresses: DataFrame,
    wanted_date: dt.date,
    buffer_days: int = 15,
) -> DataFrame:
    """Dresses a booked wedding blocks on ``wanted_date``: ``dress_id, last_event``.

    A wedding blocks the dress until ``buffer_days`` after it, and any later
    wedding blocks it too. ``last_event`` is the latest wedding among the
    dress's bookings; since blocking weddings are the latest ones, only those
    are read (a pushed-down date filter on ``brides``).
    """
    first_blocking = wanted_date - dt.timedelta(days=buffer_days - 1)
    blocking = brides_with_event(brides).where(F.col("event_date") >= F.lit(first_blocking))
    return (
        rentals.select("dress_id", "bride_id")
        .join(blocking, "bride_id")
        .groupBy("dress_id")
        .agg(F.max("event_date").alias("last_event"))
        .join(dresses.select("dress_id"), "dress_id", "left_semi")
    )


def dress_bookings(rentals: DataFrame, brides: DataFrame) -> DataFrame:
    """Per booked dress, from one pass over the rentals: ``dress_id, uses, known, last_event``.

    ``uses`` counts distinct bookings, ``known`` those by registered brides, and
    ``last_event`` is the latest of their weddings.
    """
    booked = distinct_rentals(rentals.select("rental_id", "dress_id", "bride_id"))
    people = brides.select("bride_id", "event_date", F.lit(True).alias("registered"))
    return (
        left_join_nullable(booked, people, "bride_id", spread_by="rental_id")
        .groupBy("dress_id")
        .agg(
            F.count(F.lit(1)).alias("uses"),
            F.count("registered").alias("known"),
            F.max("event_date").alias("last_event"),
        )
    )


def blocked_dresses(
    rentals: DataFrame,
    brides: DataFrame,
    wanted_date: dt.date,
    buffer_days: int = 15,
    max_uses: int = 3,
) -> DataFrame:
    """Dresses unavailable on ``wanted_date``: ``dress_id``.

    A dress is blocked when one of its bookings belongs to a registered bride
    and either a wedding holds it in the buffer or it is over-used. Bookings of
    unknown brides count towards use but never block on their own.
    """
    blocked = F.col("uses") > max_uses
    if wanted_date is not None:
        first_blocking = wanted_date - dt.timedelta(days=buffer_days - 1)
        blocked = blocked | F.coalesce(F.col("last_event") >= F.lit(first_blocking), F.lit(False))
    return dress_bookings(rentals, brides).where((F.col("known") > 0) & blocked).select("dress_id")


def available_dresses(
    dresses: DataFrame,
    rentals: DataFrame,
    brides: DataFrame,
    wanted_date: dt.date,
    price: int,
    categories: Sequence[int],
    as_of: dt.date,
    band: int = 1000,
    buffer_days: int = 15,
    max_uses: int = 3,
) -> DataFrame:
    """The salon's dress search: search results that are free on ``wanted_date``."""
    found = search_dresses(dresses, price, categories, as_of, band)
    blocked = blocked_dresses(rentals, brides, wanted_date, buffer_days, max_uses)
    return found.join(blocked, "dress_id", "left_anti").select(*SEARCH_COLUMNS)


def dress_next_free_date(
    dresses: DataFrame, rentals: DataFrame, brides: DataFrame, buffer_days: int = 15, max_uses: int = 3
) -> DataFrame:
    """For every catalog dress: ``dress_id, uses, last_event, free_from, retired``."""
    uses = F.coalesce(F.col("uses"), F.lit(0)).cast("long")
    return (
        dresses.select("dress_id")
        .join(dress_bookings(rentals, brides), "dress_id", "left")
        .select(
            "dress_id",
            uses.alias("uses"),
            "last_event",
            F.date_add("last_event", buffer_days).alias("free_from"),
            (uses > max_uses).alias("retired"),
        )
    )


def category_catalog_summary(dresses: DataFrame) -> DataFrame:
    """Per category: size, priced dresses, price range and mean, newest arrival."""
    return dresses.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("dresses"),
        F.count("dress_price").alias("priced"),
        F.min("dress_price").alias("min_price"),
        F.max("dress_price").alias("max_price"),
        F.avg("dress_price").cast("double").alias("avg_price"),
        F.max("arrived_on").alias("newest"),
    )


def available_dresses_by_status(available: DataFrame) -> DataFrame:
    """Offered dresses per category and age label, with the best rank among them."""
    return available.groupBy("category_id", "arrival_status").agg(
        F.count(F.lit(1)).alias("dresses"),
        F.min("recency_rank").cast("int").alias("min_rank"),
    )


# DuckDB statements computing the same results for the snapshot run
# (as_of 2026-06-16, price 3500 ± 1000, categories 1-3, wanted 2026-07-15).
FILTER_DRESSES_SQL = """
SELECT dress_id, category_id, dress_name, dress_price, arrived_on FROM dresses
WHERE dress_price BETWEEN 2500 AND 4500 AND category_id IN (1, 2, 3)
"""

LABEL_DRESS_AGE_SQL = """
SELECT dress_id, arrived_on, CAST(date_diff('month', arrived_on, DATE '2026-06-16') AS INTEGER) AS age_months,
  CASE WHEN date_diff('month', arrived_on, DATE '2026-06-16') < 2 THEN 'New Release'
       WHEN date_diff('month', arrived_on, DATE '2026-06-16') BETWEEN 2 AND 4 THEN 'Trendy'
       WHEN date_diff('month', arrived_on, DATE '2026-06-16') BETWEEN 5 AND 8 THEN 'Relatively New'
       ELSE 'Previous Seasons' END AS arrival_status
FROM dresses
"""

RANK_DRESSES_SQL = """
SELECT category_id,
  CAST(row_number() OVER (PARTITION BY category_id ORDER BY arrived_on DESC NULLS LAST, dress_id) AS INTEGER) AS recency_rank,
  dress_id, arrived_on
FROM dresses
"""

_SEARCH_SQL = """
SELECT category_id,
  CAST(row_number() OVER (PARTITION BY category_id ORDER BY arrived_on DESC NULLS LAST, dress_id) AS INTEGER) AS recency_rank,
  dress_id, dress_name, dress_price,
  CASE WHEN date_diff('month', arrived_on, DATE '2026-06-16') < 2 THEN 'New Release'
       WHEN date_diff('month', arrived_on, DATE '2026-06-16') BETWEEN 2 AND 4 THEN 'Trendy'
       WHEN date_diff('month', arrived_on, DATE '2026-06-16') BETWEEN 5 AND 8 THEN 'Relatively New'
       ELSE 'Previous Seasons' END AS arrival_status
FROM dresses WHERE dress_price BETWEEN 2500 AND 4500 {category_filter}
"""

SEARCH_DRESSES_SQL = _SEARCH_SQL.format(category_filter="AND category_id IN (1, 2, 3)")

DRESSES_IN_BUFFER_SQL = """
SELECT r.dress_id, max(b.event_date) AS last_event
FROM rentals r JOIN brides b ON r.bride_id = b.bride_id
WHERE b.event_date IS NOT NULL AND r.dress_id IN (SELECT dress_id FROM dresses)
GROUP BY r.dress_id
HAVING max(b.event_date) + 15 > DATE '2026-07-15'
"""

OVERUSED_DRESSES_SQL = """
SELECT dress_id, count(DISTINCT rental_id) AS uses FROM rentals GROUP BY dress_id
HAVING count(DISTINCT rental_id) > 3
"""

AVAILABLE_DRESSES_SQL = (
    "WITH search AS (" + _SEARCH_SQL.format(category_filter="") + """),
blocked AS (
  SELECT r.dress_id FROM rentals r JOIN brides b ON r.bride_id = b.bride_id
  WHERE (b.event_date IS NOT NULL AND b.event_date + 15 > DATE '2026-07-15')
     OR r.dress_id IN (SELECT dress_id FROM rentals GROUP BY dress_id HAVING count(DISTINCT rental_id) > 3)
)
SELECT * FROM search WHERE dress_id NOT IN (SELECT dress_id FROM blocked)
"""
)

AVAILABLE_DRESSES_BY_STATUS_SQL = (
    "WITH available AS (" + AVAILABLE_DRESSES_SQL + """)
SELECT category_id, arrival_status, count(*) AS dresses, CAST(min(recency_rank) AS INTEGER) AS min_rank
FROM available GROUP BY category_id, arrival_status
"""
)

DRESS_NEXT_FREE_DATE_SQL = """
WITH uses AS (SELECT dress_id, count(DISTINCT rental_id) AS uses FROM rentals GROUP BY dress_id),
last AS (
  SELECT r.dress_id, max(b.event_date) AS last_event FROM rentals r JOIN brides b ON r.bride_id = b.bride_id
  WHERE b.event_date IS NOT NULL GROUP BY r.dress_id
)
SELECT d.dress_id, coalesce(u.uses, 0) AS uses, l.last_event, l.last_event + 15 AS free_from,
  coalesce(u.uses, 0) > 3 AS retired
FROM dresses d LEFT JOIN uses u ON d.dress_id = u.dress_id LEFT JOIN last l ON d.dress_id = l.dress_id
"""

CATEGORY_CATALOG_SUMMARY_SQL = """
SELECT category_id, count(*) AS dresses, count(dress_price) AS priced, min(dress_price) AS min_price,
  max(dress_price) AS max_price, avg(dress_price) AS avg_price, max(arrived_on) AS newest
FROM dresses GROUP BY category_id
"""


def dress_turnaround(rentals: DataFrame, dresses: DataFrame, buffer_days: int = 15) -> DataFrame:
    """Per category: days from each dress's return to its next pickup by any other rental.

    Pickups are counted per dress and day first, so the search for the next one
    walks a dress's days and not its rentals.
    """
    known = distinct_rentals(rentals.select("rental_id", "dress_id", "taken_on", "returned_on")).where(F.col("taken_on").isNotNull())
    returns = known.where(F.col("returned_on") >= F.col("taken_on"))
    events = known.select("dress_id", F.col("taken_on").alias("day"), F.lit(1).alias("n")).unionByName(
        returns.select("dress_id", F.col("returned_on").alias("day"), F.lit(0).alias("n"))
    )
    later = Window.partitionBy("dress_id").orderBy(F.desc("day"))
    pickup = F.when(F.col("taken") > 0, F.col("day"))
    days = events.groupBy("dress_id", "day").agg(F.sum("n").alias("taken")).select(
        "dress_id",
        F.col("day").alias("returned_on"),
        "taken",
        F.min(pickup).over(later.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("from_day"),
        F.min(pickup).over(later.rowsBetween(Window.unboundedPreceding, -1)).alias("after_day"),
    )
    # A rental taken and returned on one day isn't its own next pickup.
    alone = (F.col("taken_on") == F.col("returned_on")) & (F.col("taken") == 1)
    gap = F.datediff(F.when(alone, F.col("after_day")).otherwise(F.col("from_day")), F.col("returned_on"))
    return (
        returns.join(days, ["dress_id", "returned_on"])
        .withColumn("days", gap)
        .where(F.col("days").isNotNull())
        .join(dresses.select("dress_id", "category_id"), "dress_id")
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("turnarounds"),
            F.avg("days").alias("avg_days"),
            F.min("days").alias("min_days"),
            F.count(F.when(F.col("days") < buffer_days, 1)).alias("under_buffer"),
        )
    )


DRESS_TURNAROUND_SQL = """
WITH r AS (SELECT DISTINCT rental_id, dress_id, taken_on, returned_on FROM rentals WHERE taken_on IS NOT NULL),
n AS (
  SELECT a.rental_id, a.dress_id, CAST(min(b.taken_on) - a.returned_on AS INTEGER) AS days
  FROM r a JOIN r b ON b.dress_id = a.dress_id AND b.rental_id <> a.rental_id AND b.taken_on >= a.returned_on
  WHERE a.returned_on >= a.taken_on GROUP BY a.rental_id, a.dress_id, a.returned_on
)
SELECT d.category_id, count(*) AS turnarounds, avg(days) AS avg_days, min(days) AS min_days,
  count(*) FILTER (WHERE days < 15) AS under_buffer
FROM n JOIN dresses d ON d.dress_id = n.dress_id GROUP BY d.category_id
"""
