"""Date parsing and calendar helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    date_from_unix_date,
    day,
    floor,
    least,
    lit,
    month,
    pmod,
    regexp_like,
    substring,
    unix_micros,
    when,
)

GROWING_MONTHS = (10, 11, 12, 1, 2, 3)
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def leading_year(text: Column | str) -> Column:
    """Parse the first four characters as a year; null unless they are ASCII digits."""
    year = substring(text, 1, 4).try_cast("bigint")
    return when(regexp_like(text, lit("^[0-9]{4}")), year)


def leading_date(text: Column | str) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date; null if invalid or outside 1900-2099.

    The range bounds the size of daily data: a station has at most 73,049 daily rows.
    """
    matches_format = regexp_like(text, lit("^(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}"))
    return when(matches_format, substring(text, 1, 10).try_cast("date"))


def month_key(date: Column | str) -> Column:
    """Return the date's month as a yyyyMM integer, or 0 for null."""
    return coalesce(F.year(date) * 100 + month(date), lit(0))


def dekad(date: Column | str) -> Column:
    """Return the sequential index of the date's dekad (a third of a month, 36 per year)."""
    dekad_of_month = least(floor((day(date) - 1) / 10), lit(2))
    return F.year(date) * 36 + (month(date) - 1) * 3 + dekad_of_month


def in_growing_season(date: Column | str) -> Column:
    """Check whether the date falls in October through March."""
    return month(date).isin(*GROWING_MONTHS)


def season_year(date: Column | str) -> Column:
    """Return the harvest year for a rainfall date; July onward maps to the next year."""
    return F.year(add_months(date, 6)).cast("bigint")


def time_bucket(instant: Column | str, width_micros: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    micros = unix_micros(instant)
    return call_function("div", micros - pmod(micros, width_micros), lit(width_micros))


def utc_date(instant: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(time_bucket(instant, MICROS_PER_DAY).cast("int"))
