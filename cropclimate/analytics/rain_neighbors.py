"""Rainfall comparison and interpolation between nearby gauges."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from cropclimate.analytics.rainfall import WET_DAY_MM
from cropclimate.analytics.stations import (
    find_nearest_stations,
    get_station_coordinates,
)
from cropclimate.functions.geo import inverse_distance_weight
from cropclimate.functions.numbers import correlation, to_thousandths
from cropclimate.operators.common import with_columns_no_inline
from cropclimate.operators.spatial import grid_points_within
from cropclimate.sources.scratch import materialize

NUM_NEIGHBORS = 5
MAX_NEIGHBOR_KM = 300
STORM_MM = 30

_STATION_MONTH_KEY = ["cd_estacao", "month_start"]


def _pack_station_months(daily_rain: DataFrame) -> DataFrame:
    """Materialize one row per station and month, with the daily values in a ``rain`` array.

    Values are in thousandths of a millimeter, or null for missing days. Shuffling one row per
    month in the neighbor join is much cheaper than shuffling daily rows.
    """
    daily_values_sql = ", ".join(
        f"max(rain) FILTER (WHERE day = {day})" for day in range(1, 32)
    )
    return materialize(
        daily_rain.withColumn("month_start", trunc("rain_date", "month"))
        .repartition(*_STATION_MONTH_KEY)
        .withColumns(
            {"day": F.day("rain_date"), "rain": to_thousandths(col("rain_mm"))}
        )
        .groupBy(*_STATION_MONTH_KEY)
        .agg(
            F.min("rain_date").alias("first_date"),
            F.max("rain_date").alias("last_date"),
            expr(f"array({daily_values_sql}) AS rain"),
        )
    )


def _join_neighbor_days(
    target_months: DataFrame,
    station_months: DataFrame,
    stations: DataFrame,
    k: int,
    max_km: float,
) -> DataFrame:
    """Join neighbor rainfall to ``target_months`` and explode to one row per gauge and day.

    ``own_rain`` and ``rain_0`` to ``rain_<k-1>`` are null where that gauge has no observation for
    ``rain_date``; ``weight_0`` to ``weight_<k-1>`` are the neighbors' inverse-distance weights.
    """
    gauges = get_station_coordinates(stations).join(
        station_months.select("cd_estacao").distinct(), "cd_estacao"
    )
    rank_filters = [f"FILTER (WHERE neighbor_rank = {n + 1})" for n in range(k)]
    # Use a sort-merge join: mostly dry months compress well, so Spark underestimates broadcast size.
    neighbor_months = station_months.withColumnRenamed(
        "cd_estacao", "neighbor_code"
    ).hint("merge")
    neighbor_rain = (
        find_nearest_stations(gauges, k, max_km)
        .withColumn("weight", inverse_distance_weight("distance_km"))
        .join(neighbor_months, "neighbor_code")
        .groupBy(*_STATION_MONTH_KEY)
        .agg(
            *(
                expr(f"first(rain) {clause} AS month_{n}")
                for n, clause in enumerate(rank_filters)
            ),
            *(
                expr(f"first(weight) {clause} AS weight_{n}")
                for n, clause in enumerate(rank_filters)
            ),
        )
    )
    array_columns = {"own_rain": "rain"} | {f"rain_{n}": f"month_{n}" for n in range(k)}
    zipped_days = arrays_zip(
        expr("sequence(0, 30) AS days_in"),
        *(
            coalesce(column, array()).alias(name)
            for name, column in array_columns.items()
        ),
    )
    return (
        target_months.join(gauges, "cd_estacao", "semi")
        .join(neighbor_rain, _STATION_MONTH_KEY, "left")
        .select("*", inline(zipped_days))
        .withColumn("rain_date", expr("month_start + days_in"))
        .filter("rain_date <= last_day(month_start)")
    )


def _neighbor_columns(prefix: str, k: int) -> list[Column]:
    return [col(f"{prefix}_{n}") for n in range(k)]


def _null_safe_sum(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, map(zeroifnull, columns))


def _count_non_null(columns: list[Column]) -> Column:
    return _null_safe_sum(column.isNotNull().cast("bigint") for column in columns)


def _find_incomplete_months(station_months: DataFrame) -> DataFrame:
    """Return the months in each station's date range with some or all days missing."""
    month_offsets_sql = "sequence(0, int(months_between(record_end, first_month)))"
    return (
        station_months.groupBy("cd_estacao")
        .agg(
            F.min("first_date").alias("record_start"),
            F.max("last_date").alias("record_end"),
        )
        .withColumn("first_month", trunc("record_start", "month"))
        .withColumn("months_in", explode(expr(month_offsets_sql)))
        .withColumn("month_start", add_months("first_month", "months_in"))
        .join(station_months, _STATION_MONTH_KEY, "left")
        .filter(
            "rain IS NULL OR size(array_compact(rain)) < day(last_day(month_start))"
        )
    )


def fill_gaps(
    daily_rain: DataFrame,
    stations: DataFrame,
    k: int = NUM_NEIGHBORS,
    max_km: float = MAX_NEIGHBOR_KM,
) -> DataFrame:
    """Impute each missing day in a gauge's date range from its nearest neighbors."""
    station_months = _pack_station_months(daily_rain)
    amounts = _neighbor_columns("rain", k)
    amount_weight_pairs = list(zip(amounts, _neighbor_columns("weight", k)))
    weighted_mean = try_divide(
        _null_safe_sum(amount * weight for amount, weight in amount_weight_pairs),
        _null_safe_sum(
            when(amount.isNotNull(), weight) for amount, weight in amount_weight_pairs
        ),
    )
    # Clamp the mean so that rounding error cannot push it outside the range of its inputs.
    low = least(lit(None), *amounts)
    high = greatest(lit(None), *amounts)
    return (
        _join_neighbor_days(
            _find_incomplete_months(station_months), station_months, stations, k, max_km
        )
        .filter("own_rain IS NULL AND rain_date BETWEEN record_start AND record_end")
        .select(
            "cd_estacao",
            "rain_date",
            _count_non_null(amounts).alias("donors_used"),
            (least(greatest(weighted_mean, low), high) / 1000).alias("estimated_mm"),
        )
    )


def compute_neighbor_agreement(
    daily_rain: DataFrame,
    stations: DataFrame,
    k: int = NUM_NEIGHBORS,
    max_km: float = MAX_NEIGHBOR_KM,
    min_days: int = 60,
) -> DataFrame:
    """Measure how well each gauge's daily rainfall agrees with the mean of its nearest neighbors.

    A low correlation, a catch ratio far from 1 or storms that no neighbor recorded suggest a faulty
    or misplaced gauge.
    """
    station_months = _pack_station_months(daily_rain)
    amounts = _neighbor_columns("rain", k)
    has_variance = expr("min(own_rain) < max(own_rain) AND min(around) < max(around)")
    is_isolated_storm = (
        f"own_rain >= {STORM_MM * 1000} AND wettest < {WET_DAY_MM * 1000}"
    )
    station_days = with_columns_no_inline(
        _join_neighbor_days(station_months, station_months, stations, k, max_km),
        around=try_divide(_null_safe_sum(amounts), _count_non_null(amounts)),
        wettest=greatest(lit(None), *amounts),
    )
    return (
        station_days.filter("own_rain IS NOT NULL AND around IS NOT NULL")
        .groupBy("cd_estacao")
        .agg(
            count("*").alias("compared_days"),
            when(has_variance, correlation("own_rain", "around")).alias("correlation"),
            expr("try_divide(sum(own_rain), sum(around)) AS catch_ratio"),
            expr(f"count_if({is_isolated_storm}) AS lone_storm_days"),
        )
        .filter(col("compared_days") >= min_days)
    )


def interpolate_rainfall_grid(
    monthly_rain: DataFrame, stations: DataFrame, radius_km: float = 75
) -> DataFrame:
    """Interpolate monthly rainfall onto a half-degree grid by inverse squared distance weighting.

    ``monthly_rain`` holds complete months. Each station expands to the few grid points in range,
    so even a point near many stations is just a sum, partially aggregated before the shuffle.
    """
    grid_points = grid_points_within(get_station_coordinates(stations), radius_km)
    return (
        grid_points.withColumn("weight", inverse_distance_weight("distance_km"))
        .join(monthly_rain.hint("merge"), "cd_estacao")
        .groupBy("lat_index", "lon_index", "month_start")
        .agg(
            count("*").alias("stations"),
            expr("sum(month_mm * weight) / sum(weight) AS rain_mm"),
            F.min("distance_km").alias("nearest_km"),
        )
    )
