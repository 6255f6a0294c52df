"""Every state that the calendar's slots have had."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.plans.booking import SLOT_KEY

STATE = ["bride_id", "turn_type", "valid_from", "valid_to"]


def calendar_history(appointments: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per slot and state, with the time from which and up to which it held.

    The stored row is a slot's first state, without a beginning; the last state has
    no end. Changes may come in any order and repeatedly. Of several at one moment
    the one with the largest id counts, and those to unknown slots are left out.
    """
    latest = changes.groupBy(*SLOT_KEY, F.col("changed_at").alias("valid_from")).agg(F.max_by(F.struct("bride_id", "turn_type"), "change_id").alias("_now"))
    latest = latest.join(appointments.select(*SLOT_KEY), SLOT_KEY, "left_semi").select(*SLOT_KEY, "_now.*", "valid_from")
    states = appointments.select(*SLOT_KEY, "bride_id", "turn_type", F.lit(None).cast("timestamp_ntz").alias("valid_from")).unionByName(latest)
    ends = F.lead("valid_from").over(Window.partitionBy(*SLOT_KEY).orderBy(F.col("valid_from").asc_nulls_first()))
    return states.withColumn("valid_to", ends).select(*SLOT_KEY, *STATE)


def slots_at(history: DataFrame, moments: DataFrame) -> DataFrame:
    """``moments`` (slot key, ``moment`` and any other columns) with what each slot held then: ``held_bride_id`` and ``held_turn_type``.

    Both are null for a free slot and for one that the history doesn't know.
    """
    held = history.select(*SLOT_KEY, F.col("bride_id").alias("held_bride_id"), F.col("turn_type").alias("held_turn_type"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    begun, open_ = F.col("_from").isNull() | (F.col("_from") <= F.col("moment")), F.col("_to").isNull() | (F.col("moment") < F.col("_to"))
    same_slot = [moments[c].eqNullSafe(held[c]) for c in SLOT_KEY]
    joined = moments.join(held, [*same_slot, begun, open_], "left")
    return joined.select(*[moments[c] for c in moments.columns], "held_bride_id", "held_turn_type")


# DuckDB statement computing the same history.
CALENDAR_HISTORY_SQL = """
WITH changes AS (
  SELECT * FROM appointment_changes
  QUALIFY row_number() OVER (PARTITION BY studio_id, turn_date, turn_minute, changed_at ORDER BY change_id DESC) = 1
), states AS (
  SELECT studio_id, turn_date, turn_minute, bride_id, turn_type, CAST(NULL AS TIMESTAMP) AS valid_from FROM appointments
  UNION ALL
  SELECT studio_id, turn_date, turn_minute, bride_id, turn_type, changed_at FROM changes
  WHERE (studio_id, turn_date, turn_minute) IN (SELECT (studio_id, turn_date, turn_minute) FROM appointments)
)
SELECT *, lead(valid_from) OVER (PARTITION BY studio_id, turn_date, turn_minute ORDER BY valid_from NULLS FIRST) AS valid_to FROM states
"""
