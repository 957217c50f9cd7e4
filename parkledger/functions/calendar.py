"""Calendar and time-of-day attributes of a ticket."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names indexed by day_of_week_num (0 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# Short month labels indexed by month number minus one.
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def day_of_week_num(d: Column) -> Column:
    """0 for Sunday up to 6 for Saturday."""
    return (F.dayofweek(d) - 1).cast("int")


def day_of_week_name(d: Column) -> Column:
    """Full English weekday name."""
    return weekday_name_of_num(day_of_week_num(d))


def weekday_name_of_num(n: Column) -> Column:
    """Weekday name for a day number 0 (Sunday) to 6."""
    return F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_NAMES]), (n + 1).cast("int"))


def month_label(m: Column) -> Column:
    """'Jan' to 'Dec' for a month number 1 to 12."""
    return F.element_at(F.array(*[F.lit(x) for x in MONTH_LABELS]), m.cast("int"))


def infraction_hour(t: Column) -> Column:
    """Hour of a four-digit HHMM time (values 24-99 kept), else NULL."""
    return F.when(t.rlike(r"^[0-9]{4}\z"), F.substring(t, 1, 2).cast("int"))


def time_of_day_bucket(hour: Column) -> Column:
    """Morning 6-11, Afternoon 12-17, Evening 18-22, any other hour Night."""
    return (
        F.when(hour.between(6, 11), "Morning")
        .when(hour.between(12, 17), "Afternoon")
        .when(hour.between(18, 22), "Evening")
        .when(hour.isNotNull(), "Night")
    )


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(d).isin(1, 7)


def year_month_label(year: Column, month: Column) -> Column:
    """'YYYY-MM' with a two-digit month."""
    return F.format_string("%d-%02d", year, month)
