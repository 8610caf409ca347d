"""Date and time expressions in the shop's local time.

Invoice timestamps have no time zone. ``date_trunc`` and ``timestampdiff`` would convert them via
the session time zone and shift those in a daylight-saving gap, so neither is used here.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "month", "quarter", "year", "all")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; a plain ``lit`` would attach a time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_of(time_col: str = "invoice_date") -> Column:
    """Return the calendar date of a timestamp."""
    return F.col(time_col).cast("date")


def truncate_to_month(time_col: str = "invoice_date") -> Column:
    """Truncate a timestamp or date to the first day of the month."""
    return F.trunc(day_of(time_col), "month")


def truncate_to_hour(time_col: str = "invoice_date") -> Column:
    """Truncate a timestamp to the start of the hour."""
    return day_of(time_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time_col)
    )


def period_start(grain: str, time_col: str) -> Column:
    """Return the period start date for a grain in ``GRAINS``, or null for ``all``."""
    if grain not in GRAINS:
        raise ValueError(f"Unknown grain {grain!r}; choose from {GRAINS}")
    if grain == "all":
        return F.lit(None).cast("date")
    return day_of(time_col) if grain == "day" else F.trunc(day_of(time_col), grain)


def calendar_parts(time_col: str = "invoice_date") -> dict[str, Column]:
    """Return year, quarter, month and day of week (Sunday=1, Saturday=7), keyed by column name."""
    return {
        "year": F.year(time_col),
        "quarter": F.quarter(time_col),
        "month": F.month(time_col),
        "day_of_week": F.dayofweek(time_col),
    }


def dates_between(start: Column, end: Column, unit: str) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, by ``day`` or ``month``."""
    if unit == "day":
        offsets = F.sequence(F.lit(0), F.datediff(end, start))
        return F.transform(offsets, lambda offset: F.date_add(start, offset))
    if unit == "month":
        offsets = F.sequence(F.lit(0), month_diff(start, end))
        return F.transform(offsets, lambda offset: F.add_months(start, offset))
    raise ValueError(f"Unknown unit {unit!r}; choose 'day' or 'month'")


def month_diff(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def epoch_minutes(time_col: str = "invoice_date") -> Column:
    """Return the number of whole minutes since 1970-01-01 00:00."""
    return (
        F.unix_date(day_of(time_col)).cast("bigint") * 1440
        + F.hour(time_col) * 60
        + F.minute(time_col)
    )
