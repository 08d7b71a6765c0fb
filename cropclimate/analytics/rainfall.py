"""Aggregate raw station readings into daily, monthly, annual and growing-season rainfall."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    substring,
    trunc,
    try_divide,
    when,
)

from cropclimate import schemas
from cropclimate.analytics.stations import get_station_states
from cropclimate.functions.dates import in_growing_season, leading_date, season_year
from cropclimate.operators.common import with_columns_no_inline
from cropclimate.sources.sizing import spread

READING_COLUMNS = tuple(schemas.RAW_TABLES["raw_weather_measurement"])
MAX_READING_MM = 500
WET_DAY_MM = 1
COMPLETE_MONTH_DAYS = 25
SEASON_DAYS = 182


def is_plausible_amount() -> Column:
    """Check whether ``precip_mm`` is in the valid range. Null and NaN do not pass."""
    return col("precip_mm").between(0, MAX_READING_MM)


def is_wet() -> Column:
    """Check whether daily rainfall meets the wet-day threshold."""
    return col("rain_mm") >= WET_DAY_MM


def with_rain_date(readings: DataFrame) -> DataFrame:
    """Add ``rain_date``, parsed from ``measurement_date``. Invalid dates become null."""
    return with_columns_no_inline(readings, rain_date=leading_date("measurement_date"))


def get_valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a station code, valid amount and ``rain_date``, including duplicates."""
    plausible = readings.filter(col("cd_estacao").isNotNull() & is_plausible_amount())
    return with_rain_date(plausible).filter("rain_date IS NOT NULL")


def invalid_reason() -> Column:
    """Return a reading's first validation failure, or null if it is valid."""
    return (
        when(col("cd_estacao").isNull(), "no_station_code")
        .when(leading_date("measurement_date").isNull(), "bad_date")
        .when(expr("precip_mm IS NULL OR isnan(precip_mm)"), "missing_value")
        .when(~is_plausible_amount(), "out_of_range")
    )


def get_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that fail validation, with a ``reason`` column."""
    return readings.withColumn("reason", invalid_reason()).filter("reason IS NOT NULL")


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Compute the count, max and unrounded sum of distinct valid readings per station and day.

    Nearly all readings are distinct, so deduplication runs after a shuffle on all columns, in
    tasks of bounded size where duplicates collapse to one entry. Daily totals are partially
    aggregated before the next shuffle, so a high-volume logger cannot cause skew. The output has
    at most one row per station and calendar day, small enough for any per-station window.
    """
    return (
        get_valid_readings(
            spread(readings.select(*READING_COLUMNS), *READING_COLUMNS).distinct()
        )
        .groupBy("cd_estacao", "rain_date")
        .agg(
            count("*").alias("readings"),
            F.max("precip_mm").alias("max_reading_mm"),
            F.sum("precip_mm").alias("rain_mm"),
        )
    )


def compute_daily_rainfall(
    readings: DataFrame, months: Sequence[int] | None = None
) -> DataFrame:
    """Compute rainfall per station and observed day, rounded to three decimals.

    This is the base table for all rainfall analyses. Seasonal analyses can pass calendar
    ``months`` to filter out the other months before the shuffle.
    """
    if months is not None:
        month_str = substring("measurement_date", 6, 2)
        readings = readings.filter(month_str.isin([f"{month:02d}" for month in months]))
    return compute_daily_totals(readings).withColumn("rain_mm", F.round("rain_mm", 3))


def compute_monthly_totals(daily: DataFrame) -> DataFrame:
    """Sum rainfall per station and month, extrapolating nearly complete months in ``month_mm``."""
    month_mm = expr("observed_mm / days_observed * day(last_day(month_start))")
    return (
        daily.groupBy("cd_estacao", trunc("rain_date", "month").alias("month_start"))
        .agg(
            count("*").alias("days_observed"),
            count_if(is_wet()).alias("wet_days"),
            F.round(F.sum("rain_mm"), 3).alias("observed_mm"),
        )
        .withColumn(
            "month_mm", when(col("days_observed") >= COMPLETE_MONTH_DAYS, month_mm)
        )
    )


def get_complete_months(daily: DataFrame) -> DataFrame:
    """Return ``(cd_estacao, month_start, month_mm)`` for months with enough observed days."""
    months = compute_monthly_totals(daily).filter("month_mm IS NOT NULL")
    return months.select("cd_estacao", "month_start", "month_mm")


def compute_monthly_rainfall(daily: DataFrame, min_years: int = 3) -> DataFrame:
    """Compare each station's monthly rainfall with its climate normal for that calendar month."""
    month_window = Window.partitionBy("cd_estacao", F.month("month_start"))
    normal_mm = when(
        count("month_mm").over(month_window) >= min_years,
        avg("month_mm").over(month_window),
    )
    return (
        compute_monthly_totals(daily)
        .withColumn("normal_mm", normal_mm)
        .withColumn("normal_ratio", try_divide("month_mm", "normal_mm"))
    )


def aggregate_by_calendar_month(agg_sql: str) -> Column:
    """Evaluate ``agg_sql`` per calendar month, returning an array from January to December."""
    month_exprs = (
        f"{agg_sql} FILTER (WHERE month(month_start) = {n})" for n in range(1, 13)
    )
    return expr(f"array({', '.join(month_exprs)})")


def _aggregate_state_years(
    daily: DataFrame, directory: DataFrame, year: Column
) -> DataFrame:
    """Compute station and date counts, totals and the mean of daily means per state and year.

    Grouping sets by date and by station give both counts in one pass without a distinct aggregate.
    """
    group_key = ["state_code", "year"]
    date_rows_filter = "FILTER (WHERE rain_date IS NOT NULL)"
    return (
        daily.join(get_station_states(directory), "cd_estacao")
        .withColumn("year", year)
        .groupingSets(
            [[*group_key, "rain_date"], [*group_key, "cd_estacao"]],
            *group_key,
            "rain_date",
            "cd_estacao",
        )
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("rain_mm").alias("rain_mm"),
            count("*").alias("station_days"),
        )
        .groupBy(*group_key)
        .agg(
            count("cd_estacao").alias("stations"),
            count("rain_date").alias("days_covered"),
            expr(f"sum(readings) {date_rows_filter} AS readings"),
            expr(f"sum(rain_mm) {date_rows_filter} AS rain_mm"),
            expr(f"avg(rain_mm / station_days) {date_rows_filter} AS mean_day_mm"),
        )
    )


def compute_state_annual_rainfall(
    daily: DataFrame, directory: DataFrame, min_days: int = 300
) -> DataFrame:
    """Compute mean rainfall per reading and an estimated annual total per state and year."""
    annual_mm = expr("mean_day_mm * dayofyear(make_date(year, 12, 31))")
    return _aggregate_state_years(
        daily, directory, F.year("rain_date").cast("bigint")
    ).select(
        "state_code",
        "year",
        "stations",
        "readings",
        "days_covered",
        expr("rain_mm / readings AS mean_reading_mm"),
        when(col("days_covered") >= min_days, annual_mm).alias("annual_rain_mm"),
    )


def state_season_rainfall(
    daily: DataFrame, directory: DataFrame, min_days: int = 150
) -> DataFrame:
    """Compute October-March rainfall per state and harvest year, and its ratio to the state mean.

    With 27 states and 201 possible years the result is always small enough to broadcast.
    """
    state_window = Window.partitionBy("state_code")
    mean_season_mm = when(
        count("*").over(state_window) > 1, avg("season_rain_mm").over(state_window)
    )
    in_season = daily.filter(in_growing_season("rain_date"))
    return (
        _aggregate_state_years(in_season, directory, season_year("rain_date"))
        .filter(col("days_covered") >= min_days)
        .withColumn("season_rain_mm", col("mean_day_mm") * SEASON_DAYS)
        .select("state_code", "year", "days_covered", "stations", "season_rain_mm")
        .withColumn("rain_ratio", try_divide("season_rain_mm", mean_season_mm))
    )
