"""Making the salon's searches and reports callable from Spark SQL.

Registers, for one session:

* ``revenue_sentence(month INT) -> STRING``: the monthly revenue sentence;
* ``search_dresses(price, k1, k2, k3, as_of)``: the catalog search, a table function;
* ``available_dresses(wanted_date, k1, k2, k3, price, as_of)``: the dress search
  minus unavailable dresses, a table function;
* ``daily_movements``: a view of the daily pickups and overdue returns for a day.

Three NULL categories mean every category. The functions read views computed
by the DataFrame jobs (monthly revenue, per-dress bookings), so both paths
share one definition of revenue and availability; the table functions add
only the call's parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.rules import NEW_RELEASE, PREVIOUS_SEASONS, RELATIVELY_NEW, TRENDY
from atelier.plans.catalog import dress_bookings
from atelier.plans.movements import daily_movements
from atelier.plans.revenue import monthly_revenue

_AGE = "((year(as_of) - year(arrived_on)) * 12 + (month(as_of) - month(arrived_on)))"

_SEARCH_BODY = f"""
SELECT CAST(category_id AS INT) AS category_id,
  CAST(row_number() OVER (PARTITION BY category_id ORDER BY arrived_on DESC NULLS LAST, dress_id) AS INT) AS recency_rank,
  dress_id, dress_name, dress_price,
  CASE WHEN {_AGE} < 2 THEN '{NEW_RELEASE}'
       WHEN {_AGE} BETWEEN 2 AND 4 THEN '{TRENDY}'
       WHEN {_AGE} BETWEEN 5 AND 8 THEN '{RELATIVELY_NEW}'
       ELSE '{PREVIOUS_SEASONS}' END AS arrival_status
FROM {{dresses}}
WHERE dress_price BETWEEN price - 1000 AND price + 1000
  AND ((k1 IS NULL AND k2 IS NULL AND k3 IS NULL) OR category_id IN (k1, k2, k3))
"""

_RESULT_COLUMNS = (
    "category_id INT, recency_rank INT, dress_id BIGINT, dress_name STRING, dress_price INT, arrival_status STRING"
)


def dress_booking_summary(rentals: DataFrame, brides: DataFrame) -> DataFrame:
    """Per dress with a registered bride's booking: ``dress_id, last_event, uses``."""
    return dress_bookings(rentals, brides).where("known > 0").select("dress_id", "last_event", "uses")


def register_sql_functions(
    spark: SparkSession,
    dresses: DataFrame,
    rentals: DataFrame,
    brides: DataFrame,
    appointments: DataFrame,
    as_of: dt.date | dt.datetime,
    *,
    prefix: str = "salon_",
) -> None:
    """Register the functions and the ``daily_movements`` view on ``spark``."""
    today = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    dresses_view = f"{prefix}dresses"
    usage_view = f"{prefix}dress_bookings"
    revenue_view = f"{prefix}monthly_revenue"
    dresses.createOrReplaceTempView(dresses_view)
    dress_booking_summary(rentals, brides).createOrReplaceTempView(usage_view)
    monthly_revenue(rentals, dresses, brides).createOrReplaceTempView(revenue_view)
    daily_movements(brides, rentals, appointments, today).createOrReplaceTempView("daily_movements")

    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION revenue_sentence(m INT) RETURNS STRING RETURN
        coalesce(
          concat('Total Revenue for ', date_format(make_date(2000, pmod(m - 1, 12) + 1, 1), 'MMMM'), ': ',
                 CAST((SELECT max(revenue) FROM {revenue_view} WHERE month = m) AS STRING), ' ILS'),
          concat('No revenue recorded for ', date_format(make_date(2000, pmod(m - 1, 12) + 1, 1), 'MMMM')))"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION search_dresses(price INT, k1 INT, k2 INT, k3 INT, as_of DATE)
        RETURNS TABLE({_RESULT_COLUMNS}) RETURN {_SEARCH_BODY.format(dresses=dresses_view)}"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION available_dresses(
          wanted_date DATE, k1 INT, k2 INT, k3 INT, price INT, as_of DATE)
        RETURNS TABLE({_RESULT_COLUMNS}) RETURN
        SELECT s.* FROM search_dresses(price, k1, k2, k3, as_of) s
        LEFT ANTI JOIN {usage_view} u ON s.dress_id = u.dress_id
          AND (u.uses > 3 OR coalesce(u.last_event >= date_sub(wanted_date, 14), false))"""
    )
