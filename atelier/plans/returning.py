"""How many brides booked in a period, and how many of them had booked before, from daily summaries.

A day's summary is a theta sketch of the brides who booked that day. Sketches can be
merged and intersected, so any period is answered without reading the rentals again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch keeps at most 2**14 hashes (128 KB): estimates are off by about 0.8%.
SKETCH_BITS = 14


def daily_bookers(rentals: DataFrame) -> DataFrame:
    """One row per day with bookings: ``day`` and ``bookers``, the sketch of its brides."""
    known = rentals.where(F.col("bride_id").isNotNull())
    return known.groupBy(F.to_date("booked_at").alias("day")).agg(F.theta_sketch_agg("bride_id", SKETCH_BITS).alias("bookers"))


def returning_brides(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` with ``brides_est``, the brides who booked in each, and ``returning_est``, those of them who had booked before.

    A period has ``first_day`` and ``last_day``; earlier bookings count from ``since``.
    All three are inclusive and must be known. A period without bookings gets zeros.
    Days meet periods by month, so a period reads no day of any other month.
    """
    columns = periods.columns
    month = lambda day: F.trunc(day, "month")
    asked = periods.withColumn("_month", F.explode(F.sequence(month("since"), month("last_day"), F.expr("interval 1 month"))))
    days = summaries.select(month("day").alias("_month"), F.col("day").alias("_day"), "bookers")
    now = F.col("_day").between(F.col("first_day"), F.col("last_day"))
    before = (F.col("_day") >= F.col("since")) & (F.col("_day") < F.col("first_day"))
    merged = (
        asked.join(days, "_month", "left")
        .groupBy(*columns)
        .agg(*[F.theta_union_agg(F.when(part, F.col("bookers")), SKETCH_BITS).alias(name) for part, name in ((now, "_now"), (before, "_before"))])
    )
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")
    return merged.select(*columns, size("_now").alias("brides_est"), size(F.theta_intersection("_now", "_before")).alias("returning_est"))


def trailing_years(summaries: DataFrame) -> DataFrame:
    """For every month with bookings, the 12 months that end with it and, as ``since``, the 12 before."""
    months = summaries.select(F.trunc("day", "month").alias("_month")).distinct()
    return months.select(
        F.year("_month").alias("year"),
        F.month("_month").alias("month"),
        F.add_months("_month", -11).alias("first_day"),
        F.last_day("_month").alias("last_day"),
        F.add_months("_month", -23).alias("since"),
    )


# DuckDB statement for the exact numbers that are estimated, with the brides of all 24 months.
RETURNING_BRIDES_SQL = """
WITH booked AS (SELECT DISTINCT bride_id, CAST(date_trunc('month', booked_at) AS DATE) AS m FROM rentals WHERE bride_id IS NOT NULL),
months AS (SELECT DISTINCT m AS last_m FROM booked),
seen AS (
  SELECT last_m, bride_id, bool_or(m > last_m - INTERVAL 12 MONTH) AS is_now, bool_or(m <= last_m - INTERVAL 12 MONTH) AS was_before
  FROM months JOIN booked ON m <= last_m AND m > last_m - INTERVAL 24 MONTH GROUP BY last_m, bride_id
)
SELECT CAST(year(last_m) AS INTEGER) AS year, CAST(month(last_m) AS INTEGER) AS month, count(*) FILTER (WHERE is_now) AS brides,
  count(*) FILTER (WHERE is_now AND was_before) AS returning_brides, count(*) AS either FROM seen GROUP BY last_m
"""
