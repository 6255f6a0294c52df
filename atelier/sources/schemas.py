"""Declared schemas of the salon tables.

Every job reads its inputs with these schemas, so a renamed column or a changed
type is caught when the table is opened instead of surfacing as wrong results.
"""

from __future__ import annotations

from pyspark.sql import types as T

BRIDES = T.StructType(
    [
        T.StructField("bride_id", T.LongType()),
        T.StructField("bride_name", T.StringType()),
        T.StructField("bride_phone", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("studio_id", T.LongType()),
        T.StructField("registered_at", T.TimestampNTZType()),
    ]
)

DRESSES = T.StructType(
    [
        T.StructField("dress_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("dress_name", T.StringType()),
        T.StructField("dress_price", T.IntegerType()),
        T.StructField("arrived_on", T.DateType()),
    ]
)

SEAMSTRESSES = T.StructType(
    [
        T.StructField("seamstress_id", T.LongType()),
        T.StructField("seamstress_name", T.StringType()),
        T.StructField("skill", T.StringType()),
        T.StructField("hired_on", T.DateType()),
    ]
)

ALTERATIONS = T.StructType(
    [
        T.StructField("fix_id", T.LongType()),
        T.StructField("bride_id", T.LongType()),
        T.StructField("dress_id", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("fix_type", T.StringType()),
        T.StructField("seamstress_id", T.LongType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

ALTERATION_REQUESTS = T.StructType(
    [
        T.StructField("fix_id", T.LongType()),
        T.StructField("bride_id", T.LongType()),
        T.StructField("dress_id", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

RENTALS = T.StructType(
    [
        T.StructField("rental_id", T.LongType()),
        T.StructField("bride_id", T.LongType()),
        T.StructField("dress_id", T.LongType()),
        T.StructField("paid", T.BooleanType()),
        T.StructField("taken_on", T.DateType()),
        T.StructField("returned_on", T.DateType()),
        T.StructField("booked_at", T.TimestampNTZType()),
    ]
)

APPOINTMENTS = T.StructType(
    [
        T.StructField("turn_id", T.LongType()),
        T.StructField("studio_id", T.LongType()),
        T.StructField("turn_date", T.DateType()),
        T.StructField("turn_minute", T.IntegerType()),
        T.StructField("bride_id", T.LongType()),
        T.StructField("turn_type", T.StringType()),
    ]
)

ALTERATION_COMPLETIONS = T.StructType([T.StructField("fix_id", T.LongType()), T.StructField("finished_on", T.DateType())])

RENTAL_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("rental_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("happened_at", T.TimestampNTZType()),
    ]
)

APPOINTMENT_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("studio_id", T.LongType()),
        T.StructField("turn_date", T.DateType()),
        T.StructField("turn_minute", T.IntegerType()),
        T.StructField("bride_id", T.LongType()),
        T.StructField("turn_type", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "brides": BRIDES,
    "dresses": DRESSES,
    "seamstresses": SEAMSTRESSES,
    "alterations": ALTERATIONS,
    "alteration_requests": ALTERATION_REQUESTS,
    "rentals": RENTALS,
    "appointments": APPOINTMENTS,
    "alteration_completions": ALTERATION_COMPLETIONS,
    "rental_events": RENTAL_EVENTS,
    "appointment_changes": APPOINTMENT_CHANGES,
}

# The key column of each table, in the order the tables are reported.
ID_COLUMNS: dict[str, str] = {
    "brides": "bride_id",
    "dresses": "dress_id",
    "seamstresses": "seamstress_id",
    "alterations": "fix_id",
    "alteration_requests": "fix_id",
    "rentals": "rental_id",
    "appointments": "turn_id",
}
