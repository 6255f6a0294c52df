"""Revenue reports: rentals at catalog price, by the month of the brides' weddings.

Revenue follows the wedding, not the booking or the payment: every rental of a
catalog dress by a bride with a known wedding date counts at the dress's
catalog price, paid or not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.rules import revenue_sentence
from atelier.plans.common import distinct_rentals, kept_rental_counts

def _revenue():
    return F.sum(F.col("dress_price").cast("long") * F.col("n"))


def monthly_revenue(rentals: DataFrame, dresses: DataFrame, brides: DataFrame) -> DataFrame:
    """``month, revenue`` for every month number with a kept rental, all years pooled."""
    counts = kept_rental_counts(rentals, dresses, brides, ["month"])
    return counts.groupBy(F.col("month").cast("int").alias("month")).agg(_revenue().alias("revenue"))


def revenue_report(months: Sequence[int], monthly: DataFrame) -> DataFrame:
    """``month, revenue, message`` for each requested month number.

    ``monthly`` is :func:`monthly_revenue`. Month numbers outside 1-12 wrap for
    the name (0 is December) and never have revenue.
    """
    spark = monthly.sparkSession
    wanted = spark.createDataFrame([(m,) for m in months], T.StructType([T.StructField("month", T.IntegerType())]))
    return (
        wanted.join(F.broadcast(monthly), "month", "left")
        .select("month", "revenue", revenue_sentence(F.col("month"), F.col("revenue")).alias("message"))
    )


def revenue_by_year_month(rentals: DataFrame, dresses: DataFrame, brides: DataFrame) -> DataFrame:
    """``year, month, rentals, revenue, paid_revenue`` per wedding year and month."""
    counts = kept_rental_counts(rentals, dresses, brides, ["year", "month", "paid"])
    paid = F.sum(F.when(F.col("paid"), F.col("dress_price").cast("long") * F.col("n")))
    return counts.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.sum("n").cast("long").alias("rentals"),
        _revenue().alias("revenue"),
        F.coalesce(paid, F.lit(0).cast("long")).alias("paid_revenue"),
    )


def revenue_by_studio_month(rentals: DataFrame, dresses: DataFrame, brides: DataFrame) -> DataFrame:
    """``studio_id, year, month, rentals, revenue``, the studio being the bride's."""
    counts = kept_rental_counts(rentals, dresses, brides, ["studio_id", "year", "month"], ("studio_id",))
    return counts.groupBy(
        "studio_id", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")
    ).agg(F.sum("n").cast("long").alias("rentals"), _revenue().alias("revenue"))


def revenue_drilldown(rentals: DataFrame, dresses: DataFrame, brides: DataFrame) -> DataFrame:
    """Rentals, different brides and revenue for every combination of studio, category and wedding month.

    ``by_studio``, ``by_category`` and ``by_month`` tell what a row is grouped by;
    the columns of the others are null. A bride has one studio and one wedding, and
    so differs between groups by category alone. One of her categories is marked,
    and counting the marks counts her once where categories are pooled. All levels
    thus add up from one pass over the rentals, without a distinct count.
    """
    cell = ["studio_id", "category_id", "year", "month"]
    counts = kept_rental_counts(rentals, dresses, brides, ["bride_id", "year", "month", "studio_id"], ("studio_id",))
    each = counts.groupBy("bride_id", *cell).agg(F.sum("n").alias("n"), _revenue().alias("revenue"))
    marked = F.row_number().over(Window.partitionBy("bride_id").orderBy("category_id")) == 1
    cells = each.withColumn("once", marked.cast("long")).groupBy(*cell).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("by_kind"), F.sum("once").alias("once"), F.sum("revenue").alias("revenue")
    )
    day = F.struct("year", "month")
    cube = cells.select("studio_id", "category_id", day.alias("_month"), "n", "by_kind", "once", "revenue").cube("studio_id", "category_id", "_month")
    levels = cube.agg(
        *[(F.grouping(c) == 0).alias(name) for c, name in (("studio_id", "by_studio"), ("category_id", "by_category"), ("_month", "by_month"))],
        F.sum("n").alias("rentals"), F.sum("by_kind").alias("by_kind"), F.sum("once").alias("once"), F.sum("revenue").alias("revenue"),
    )
    # A table without rentals has no grand total either.
    return levels.where(F.col("rentals").isNotNull()).select(
        "by_studio", "by_category", "by_month", "studio_id", "category_id",
        F.col("_month.year").cast("int").alias("year"), F.col("_month.month").cast("int").alias("month"),
        F.col("rentals").cast("long").alias("rentals"), F.when(F.col("by_category"), F.col("by_kind")).otherwise(F.col("once")).alias("brides"), F.col("revenue").cast("long").alias("revenue"),
    )


def revenue_by_category(rentals: DataFrame, dresses: DataFrame, brides: DataFrame) -> DataFrame:
    """``category_id, year, rentals, dresses, revenue`` per dress category and wedding year."""
    counts = kept_rental_counts(rentals, dresses, brides, ["year"])
    return counts.groupBy("category_id", F.col("year").cast("int").alias("year")).agg(
        F.sum("n").cast("long").alias("rentals"),
        F.count(F.lit(1)).alias("dresses"),
        _revenue().alias("revenue"),
    )


def top_dresses_by_revenue(rentals: DataFrame, dresses: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` dresses by rental revenue: ``rank, dress_id, dress_name, rentals, revenue``.

    Rentals per dress are counted with a partial aggregate; the ordering keeps
    only ``top`` rows per task before merging (no global sort), and ranks are
    numbered after that cut, so the one unpartitioned window sees ``top`` rows.
    """
    counts = (
        rentals.select("dress_id", "rental_id")
        .distinct()
        .groupBy("dress_id")
        .agg(F.count(F.lit(1)).alias("rentals"))
    )
    ranked = (
        counts.join(dresses.where(F.col("dress_price").isNotNull()).select("dress_id", "dress_name", "dress_price"), "dress_id")
        .withColumn("revenue", F.col("rentals") * F.col("dress_price").cast("long"))
        .orderBy(F.desc("revenue"), F.asc("dress_id"))
        .limit(top)
    )
    order = Window.orderBy(F.desc("revenue"), F.asc("dress_id"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "dress_id", "dress_name", "rentals", "revenue"
    )


def unpaid_balance_by_bride(rentals: DataFrame, dresses: DataFrame, brides: DataFrame) -> DataFrame:
    """Brides with rentals not marked paid: ``bride_id, bride_name, unpaid, unknown, owed``."""
    open_rentals = distinct_rentals(rentals.select("rental_id", "bride_id", "dress_id", "paid")).where(
        F.col("bride_id").isNotNull() & ~F.coalesce(F.col("paid"), F.lit(False))
    )
    per_dress = open_rentals.groupBy("bride_id", "dress_id", "paid").agg(F.count(F.lit(1)).alias("n"))
    priced = per_dress.join(dresses.select("dress_id", "dress_price"), "dress_id", "left")
    unpaid = F.col("paid").isNotNull()
    per_bride = priced.groupBy("bride_id").agg(
        F.sum(F.when(unpaid, F.col("n")).otherwise(0)).cast("long").alias("unpaid"),
        F.sum(F.when(~unpaid, F.col("n")).otherwise(0)).cast("long").alias("unknown"),
        F.coalesce(F.sum(F.when(unpaid, F.col("dress_price").cast("long") * F.col("n"))), F.lit(0).cast("long")).alias("owed"),
    )
    return per_bride.join(brides.select("bride_id", "bride_name"), "bride_id", "left").select(
        "bride_id", "bride_name", "unpaid", "unknown", "owed"
    )


# DuckDB statements computing the same results.
_KEPT_SQL = """
WITH kept AS (
  SELECT DISTINCT r.rental_id, r.dress_id, r.paid, b.event_date, b.studio_id, d.dress_price, d.category_id
  FROM rentals r JOIN brides b ON r.bride_id = b.bride_id JOIN dresses d ON r.dress_id = d.dress_id
  WHERE b.event_date IS NOT NULL
)
"""

MONTHLY_REVENUE_SQL = _KEPT_SQL + """
SELECT CAST(month(event_date) AS INTEGER) AS month, CAST(sum(dress_price) AS BIGINT) AS revenue
FROM kept GROUP BY 1
"""

REVENUE_REPORT_SQL = _KEPT_SQL + """, monthly AS (
  SELECT CAST(month(event_date) AS INTEGER) AS month, CAST(sum(dress_price) AS BIGINT) AS revenue FROM kept GROUP BY 1
), months AS (SELECT CAST(range AS INTEGER) AS month FROM range(0, 14))
SELECT m.month, r.revenue,
  CASE WHEN r.revenue IS NOT NULL
       THEN 'Total Revenue for ' || monthname(make_date(2000, ((m.month + 11) % 12) + 1, 1)) || ': ' || CAST(r.revenue AS VARCHAR) || ' ILS'
       ELSE 'No revenue recorded for ' || monthname(make_date(2000, ((m.month + 11) % 12) + 1, 1)) END AS message
FROM months m LEFT JOIN monthly r ON m.month = r.month
"""

REVENUE_BY_YEAR_MONTH_SQL = _KEPT_SQL + """
SELECT CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
  count(*) AS rentals, CAST(sum(dress_price) AS BIGINT) AS revenue,
  CAST(coalesce(sum(CASE WHEN paid THEN dress_price END), 0) AS BIGINT) AS paid_revenue
FROM kept GROUP BY 1, 2
"""

REVENUE_BY_STUDIO_MONTH_SQL = _KEPT_SQL + """
SELECT studio_id, CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
  count(*) AS rentals, CAST(sum(dress_price) AS BIGINT) AS revenue
FROM kept GROUP BY 1, 2, 3
"""

REVENUE_BY_CATEGORY_SQL = _KEPT_SQL + """
SELECT category_id, CAST(year(event_date) AS INTEGER) AS year, count(*) AS rentals,
  count(DISTINCT dress_id) AS dresses, CAST(sum(dress_price) AS BIGINT) AS revenue
FROM kept GROUP BY 1, 2
"""

TOP_DRESSES_BY_REVENUE_SQL = """
WITH per AS (
  SELECT d.dress_id, d.dress_name, count(DISTINCT r.rental_id) AS rentals,
    count(DISTINCT r.rental_id) * d.dress_price AS revenue
  FROM rentals r JOIN dresses d ON r.dress_id = d.dress_id
  WHERE d.dress_price IS NOT NULL GROUP BY d.dress_id, d.dress_name, d.dress_price
)
SELECT CAST(rank AS INTEGER) AS rank, dress_id, dress_name, rentals, CAST(revenue AS BIGINT) AS revenue FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC, dress_id) AS rank, * FROM per
) WHERE rank <= 100
"""

UNPAID_BALANCE_BY_BRIDE_SQL = """
WITH r AS (SELECT DISTINCT rental_id, bride_id, dress_id, paid FROM rentals WHERE bride_id IS NOT NULL),
o AS (SELECT * FROM r WHERE paid IS NULL OR NOT paid)
SELECT o.bride_id, any_value(b.bride_name) AS bride_name,
  count(*) FILTER (WHERE o.paid = false) AS unpaid,
  count(*) FILTER (WHERE o.paid IS NULL) AS unknown,
  CAST(coalesce(sum(d.dress_price) FILTER (WHERE o.paid = false), 0) AS BIGINT) AS owed
FROM o LEFT JOIN dresses d ON o.dress_id = d.dress_id LEFT JOIN brides b ON o.bride_id = b.bride_id
GROUP BY o.bride_id
"""

REVENUE_DRILLDOWN_SQL = """
WITH kept AS (
  SELECT b.studio_id, d.category_id, year(b.event_date) AS y, month(b.event_date) AS m, r.bride_id, d.dress_price
  FROM (SELECT DISTINCT rental_id, bride_id, dress_id FROM rentals) r
  JOIN brides b ON b.bride_id = r.bride_id JOIN dresses d ON d.dress_id = r.dress_id WHERE b.event_date IS NOT NULL
)
SELECT grouping(studio_id) = 0 AS by_studio, grouping(category_id) = 0 AS by_category, grouping(y) = 0 AS by_month,
  studio_id, category_id, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, count(*) AS rentals, count(DISTINCT bride_id) AS brides, CAST(sum(dress_price) AS BIGINT) AS revenue
FROM kept GROUP BY GROUPING SETS ((studio_id, category_id, y, m), (studio_id, category_id), (studio_id, y, m), (category_id, y, m), (studio_id), (category_id), (y, m), ())
HAVING count(*) > 0
"""
