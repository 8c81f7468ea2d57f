"""Date conversions that are independent of the system and session time zones."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    lit,
    substring_index,
    timestamp_add,
    unix_date,
    weekday,
)

SECONDS_PER_DAY = 86_400


def epoch_to_date(epoch_seconds: Column, time_zone: str = "UTC") -> Column:
    """Convert epoch seconds to the calendar date in ``time_zone``."""
    utc_timestamp = timestamp_add(
        "SECOND", epoch_seconds, expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    )
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp).cast("date")


def date_to_epoch(date_col: Column | str) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(date_col).cast("bigint") * SECONDS_PER_DAY


def format_date(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return date_col.cast("string")


def format_month(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(format_date(date_col), "-", 2)


def is_weekday(date_col: Column | str) -> Column:
    """Check whether a date falls on Monday through Friday."""
    return weekday(date_col) < 5
