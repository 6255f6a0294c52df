"""The salon's business rules as Spark column expressions.

Everything here builds a ``Column``; nothing runs Python per row, so the rules
stay inside whole-stage code generation wherever they are used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alteration keywords, in Hebrew, as the studios type them into job descriptions:
# addition, zipper, narrowing and hem.
ADD = "תוספת"
ZIP = "רוכסן"
NARROW = "הצרה"
HEM = "מכפלת"

# Job types, which are also the seamstress skills they need.
COMPLEX = "Complex"
STANDARD = "Standard"
SIMPLE = "Simple"
JOB_TYPES = (SIMPLE, STANDARD, COMPLEX)

# Only this many leading characters of a description are examined.
DESCRIPTION_PREFIX = 100

# Arrival labels, newest first, with the age in whole months where each one ends.
NEW_RELEASE = "New Release"
TRENDY = "Trendy"
RELATIVELY_NEW = "Relatively New"
PREVIOUS_SEASONS = "Previous Seasons"

PICKUP = "Pickup"
FITTING = "Fitting"


def classify_description(description: Column) -> Column:
    """Job type of an alteration from its description; NULL when no rule holds.

    Only the first 100 characters count. First rule wins: an addition or a
    zipper is Complex, a narrowing is Standard, a description that starts with
    a hem is Simple. Matching is exact, with no trimming.
    """
    head = F.substring(description, 1, DESCRIPTION_PREFIX)
    return (
        F.when(head.contains(ADD) | head.contains(ZIP), F.lit(COMPLEX))
        .when(head.contains(NARROW), F.lit(STANDARD))
        .when(head.startswith(HEM), F.lit(SIMPLE))
    )


def rejection_reason(description: Column) -> Column:
    """Why a description that classifies to NULL was rejected."""
    return F.when(description.isNull(), F.lit("missing_description")).otherwise(
        F.lit("no_keyword")
    )


def months_since(earlier: Column, as_of: dt.date) -> Column:
    """Calendar-month boundaries crossed from ``earlier`` to ``as_of``; days do not count."""
    return (F.lit(as_of.year) - F.year(earlier)) * 12 + (F.lit(as_of.month) - F.month(earlier))


def arrival_status(age_months: Column) -> Column:
    """Label a dress by its age in months; unknown ages count as old stock."""
    return (
        F.when(age_months < 2, F.lit(NEW_RELEASE))
        .when(age_months.between(2, 4), F.lit(TRENDY))
        .when(age_months.between(5, 8), F.lit(RELATIVELY_NEW))
        .otherwise(F.lit(PREVIOUS_SEASONS))
    )


def month_name(month_number: Column) -> Column:
    """English month name, wrapping so that 0 is December and 13 is January."""
    normalized = F.pmod(month_number - 1, F.lit(12)) + 1
    return F.date_format(F.make_date(F.lit(2000), normalized, F.lit(1)), "MMMM")


def revenue_sentence(month_number: Column, revenue: Column) -> Column:
    """The monthly revenue sentence the salon reports."""
    name = month_name(month_number)
    return F.when(
        revenue.isNotNull(),
        F.concat(F.lit("Total Revenue for "), name, F.lit(": "), revenue.cast("string"), F.lit(" ILS")),
    ).otherwise(F.concat(F.lit("No revenue recorded for "), name))


def name_key(name: Column) -> Column:
    """A bride's name for matching: outer blanks gone, inner runs of blanks as one, letters case-folded."""
    stripped = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    # Upper case first unites letters such as ß and SS; Spark drops an upper() directly inside a lower().
    return F.lower(F.regexp_replace(F.upper(stripped), r"(?U)\s+", " "))


def phone_key(phone: Column) -> Column:
    """A phone number reduced to its digits."""
    return F.regexp_replace(phone, r"[^0-9]", "")


def as_date(value: dt.date | dt.datetime) -> dt.date:
    """The calendar date of a date or a zone-free timestamp."""
    return value.date() if isinstance(value, dt.datetime) else value


def as_timestamp(value: dt.date | dt.datetime) -> dt.datetime:
    """A zone-free timestamp; a bare date means its midnight."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime(value.year, value.month, value.day)
