"""Helpers for calendar month numbers and English month names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_COLUMNS = ("year", "month")

# Hardcoded because the budget table stores English names regardless of the system locale.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def period_columns(date: Column | str) -> list[Column]:
    """Extract `year` and `month` columns from a date."""
    return [F.year(date).alias("year"), F.month(date).alias("month")]


def month_number(name: Column) -> Column:
    """Return 1 to 12 for an exact match on a month name, and null otherwise."""
    return F.nullifzero(F.array_position(F.lit(list(MONTH_NAMES)), name)).cast("int")


def month_name(number: Column) -> Column:
    """Return the English name of month 1 to 12."""
    return F.element_at(F.lit(list(MONTH_NAMES)), number)
