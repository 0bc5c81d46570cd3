"""Calendar features for dates and ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def day(value: date) -> Column:
    """Return a date literal, cast from a string to avoid time zone and calendar conversion."""
    return F.lit(value.isoformat()).cast("date")


def weekday_name(time: Column) -> Column:
    """Return the English weekday name."""
    return F.element_at(F.lit(list(WEEKDAY_NAMES)), F.dayofweek(time))


def month_number(time: str | Column) -> Column:
    """Return the number of calendar months since the start of year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since 1970-01-01 00:00, without time zone conversion."""
    return (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("long")


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour. ``date_trunc`` would shift times that fall in a DST gap of the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )
