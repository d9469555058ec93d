"""Date and timestamp helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    regexp_extract,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

_MICROS_PER_DAY = 86_400_000_000


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the first ten characters as a ``YYYY-MM-DD`` date, returning null if they are invalid."""
    return regexp_extract(text, r"^(?!0000)\d{4}-\d{2}-\d{2}", 0).try_cast("date")


def utc_date(timestamp: Column | str) -> Column:
    days = (unix_micros(timestamp) - _micros_of_day(timestamp)) / _MICROS_PER_DAY
    return date_from_unix_date(days.cast("int"))


def utc_midnight(date: Column | str) -> Column:
    return timestamp_micros(unix_date(date).cast("bigint") * _MICROS_PER_DAY)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format as ISO 8601 in UTC, omitting the zone and zero fractional seconds. The strings sort chronologically."""
    micros = _micros_of_day(timestamp)
    seconds = floor(micros / 1_000_000)
    fraction = micros % 1_000_000
    return concat(
        utc_date(timestamp).cast("string"),
        format_string(
            "T%02d:%02d:%02d",
            floor(seconds / 3600),
            floor(seconds / 60) % 60,
            seconds % 60,
        ),
        when(fraction == 0, "").otherwise(format_string(".%06d", fraction)),
    )


def within_years(
    year: Column, year_from: Column | int | None, year_to: Column | int | None
) -> Column:
    """Check that a year is within inclusive bounds. Null bounds are ignored; a null year fails any non-null bound."""
    lower, upper = lit(year_from), lit(year_to)
    return (lower.isNull() | (year >= lower)) & (upper.isNull() | (year <= upper))


def _micros_of_day(timestamp: Column | str) -> Column:
    return pmod(unix_micros(timestamp), lit(_MICROS_PER_DAY))
