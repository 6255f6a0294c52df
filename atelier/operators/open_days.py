"""Calendar arithmetic for studios open Sunday to Thursday, 15 slots a day.

Open days are numbered consecutively (five per week), which turns "the k-th
open day after a date" and "open days between two dates" into column
arithmetic: no calendar table has to be generated or joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appointment slots: 08:30 to 15:30 every 30 minutes, as minutes after midnight.
FIRST_MINUTE = 510
LAST_MINUTE = 930
STEP_MINUTES = 30
SLOTS_PER_DAY = 15
SLOT_MINUTES = tuple(range(FIRST_MINUTE, LAST_MINUTE + 1, STEP_MINUTES))

OPEN_DAYS_PER_WEEK = 5
# A Sunday, used as day 0 of the open-day numbering.
_ANCHOR_SUNDAY = dt.date(1970, 1, 4)
_ANCHOR_UNIX_DAY = 3


def is_open_day(day: Column) -> Column:
    """Sunday (1) to Thursday (5) in Spark's ``dayofweek``."""
    return F.dayofweek(day) <= 5


def open_days_before(day: Column) -> Column:
    """Number of open days before ``day`` since the anchor Sunday (may be negative)."""
    offset = F.unix_date(day) - F.lit(_ANCHOR_UNIX_DAY)
    weeks = F.floor(offset / F.lit(7))
    return weeks * OPEN_DAYS_PER_WEEK + F.least(F.pmod(offset, F.lit(7)), F.lit(OPEN_DAYS_PER_WEEK))


def open_day_number(index: Column) -> Column:
    """The open day with the given number: the inverse of :func:`open_days_before`."""
    weeks = F.floor(index / F.lit(OPEN_DAYS_PER_WEEK))
    within = F.pmod(index, F.lit(OPEN_DAYS_PER_WEEK))
    return F.date_add(F.lit(_ANCHOR_SUNDAY), (weeks * 7 + within).cast("int"))


def slot_minute(position: Column) -> Column:
    """Start minute of the slot at 0-based ``position`` within a day."""
    return F.lit(FIRST_MINUTE) + F.lit(STEP_MINUTES) * position


def minutes_array() -> Column:
    """The day's slot start minutes as an array, for ``explode``."""
    return F.sequence(F.lit(FIRST_MINUTE), F.lit(LAST_MINUTE), F.lit(STEP_MINUTES))
