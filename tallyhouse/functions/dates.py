"""Date and time calculations with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    day,
    extract,
    from_utc_timestamp,
    lit,
    lpad,
    month,
    to_date,
    unix_micros,
    weekofyear,
    year,
)


def local_date(timestamp: Column | str, timezone: str) -> Column:
    return to_date(from_utc_timestamp(timestamp, timezone))


def term_months(start: Column | str, end: Column | str) -> Column:
    """Return the term length using the spreadsheet convention: completed months plus one.

    ``months_between`` is unsuitable because it counts January 31 to February 28 as a full month.
    """
    month_diff = (year(end) - year(start)) * 12 + month(end) - month(start)
    return month_diff + (day(end) >= day(start)).cast("int")


def iso_week_label(date: Column | str) -> Column:
    """Format a date as its ISO week and week-year, e.g. ``53/2026`` for 2027-01-01."""
    week = lpad(weekofyear(date).cast("string"), 2, "0")
    return concat(week, lit("/"), extract(lit("YEAROFWEEK"), date).cast("string"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / 3.6e9
