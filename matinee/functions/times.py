"""Calendar arithmetic on timestamps without a time zone.

``date_trunc`` and ``date_format`` convert through the session time zone, which shifts any timestamp
in a daylight-saving gap. These expressions return the same result in every time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    get,
    hour,
    lit,
    month,
    substring_index,
    trunc,
    weekday,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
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


def minutes(amount: Column | int) -> Column:
    """Return an interval of ``amount`` minutes."""
    return expr("INTERVAL 1 MINUTE") * amount


def start_of_day(day: date) -> Column:
    """Return the start of a day as a timestamp literal, suitable for predicate pushdown."""
    return lit(day).cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz") + minutes(hour(timestamp) * 60)


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def weekday_name(timestamp: Column) -> Column:
    return get(lit(list(WEEKDAYS)), weekday(timestamp.cast("date")))


def month_name(timestamp: Column) -> Column:
    return get(lit(list(MONTHS)), month(timestamp.cast("date")) - 1)


def calendar_columns(start_time: Column) -> dict[str, Column]:
    """Return the weekday and month columns that are stored with a session."""
    return {
        "watch_day": weekday_name(start_time),
        "watch_month": month_name(start_time),
    }


def timestamp_text(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)
