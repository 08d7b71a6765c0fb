"""Approximate statistics from mergeable, fixed-memory sketches, for monitoring at any scale."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    month,
    percentile_approx,
    substring,
)

from cropclimate.analytics.rainfall import get_valid_readings
from cropclimate.analytics.stations import get_station_states
from cropclimate.operators.common import salted_join, union_by_name, nullify_non_finite
from cropclimate.operators.staging import station_year_totals
from cropclimate.sources.scratch import materialize

# 2**14 registers give distinct counts with a 0.8% standard error in at most 16 kB.
_HLL_PRECISION = 14
# Limits a quantile's rank error to 0.1% of the row count.
_QUANTILE_ACCURACY = 1000


def _distinct_sketch(*columns: str) -> str:
    """Return SQL for a HyperLogLog sketch. Values are hashed because the sketch would skip ''."""
    return f"hll_sketch_agg(xxhash64({', '.join(columns)}), {_HLL_PRECISION})"


def compute_reading_quantiles(readings: DataFrame, directory: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of non-zero readings per state and calendar month."""
    quantiles = percentile_approx("precip_mm", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    nonzero_readings = get_valid_readings(readings.filter("precip_mm > 0"))
    return (
        salted_join(
            nonzero_readings.drop("loaded_at"),
            get_station_states(directory),
            "cd_estacao",
        )
        .groupBy("state_code", month("rain_date").alias("month_no"))
        .agg(
            count("*").alias("readings"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(("p50_mm", "p90_mm", "p99_mm"))
            ),
        )
    )


def build_monthly_coverage_sketches(readings: DataFrame) -> DataFrame:
    """Count valid readings and build HLL sketches of stations and station-days per month."""
    return (
        get_valid_readings(readings)
        .groupBy(substring("measurement_date", 1, 7).alias("month"))
        .agg(
            count("*").alias("row_count"),
            expr(_distinct_sketch("cd_estacao")).alias("stations"),
            expr(_distinct_sketch("cd_estacao", "rain_date")).alias("station_days"),
        )
    )


def estimate_reporting_coverage(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct stations and station-days per month, year and overall."""
    return (
        sketches.selectExpr(
            "*", "explode(array(month, left(month, 4), 'all')) AS period"
        )
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("stations")).alias("stations"),
            hll_sketch_estimate(hll_union_agg("station_days")).alias("station_days"),
        )
    )


def find_heavy_hitter_stations(
    readings: DataFrame, min_percent: float = 2
) -> DataFrame:
    """Find stations that account for at least ``min_percent`` of a year's readings.

    Partial aggregation by station and year already shrinks the data before the shuffle, so exact
    counts are used. The totals, one row per four-digit year, are broadcast.
    """
    counts = materialize(station_year_totals(readings).drop("rain_mm"))
    totals = counts.groupBy("year").agg(F.sum("readings").alias("year_readings"))
    return (
        counts.join(broadcast(totals), "year")
        .filter(col("readings") * 100 >= col("year_readings") * min_percent)
        .selectExpr(
            "year", "cd_estacao", "year_readings", "readings AS estimated_readings"
        )
    )


def _column_profile(name: str, is_measure: bool) -> Column:
    column = f"`{name}`"
    measure = column if is_measure else "double(NULL)"
    return expr(f"""named_struct(
            'column_name', '{name}',
            'row_count', count(*),
            'null_count', count(*) - count({column}),
            'distinct_values',
                hll_sketch_estimate({_distinct_sketch(column)} FILTER (WHERE {column} IS NOT NULL)),
            'min_value', min({measure}),
            'max_value', max({measure}),
            'median_value', percentile_approx({measure}, 0.5, {_QUANTILE_ACCURACY}))""")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's null count, distinct count, range and median in one pass per table."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        measures = [name for name, dtype in df.dtypes if dtype == "double"]
        profiles = array(
            *(_column_profile(name, name in measures) for name in df.columns)
        )
        return (
            nullify_non_finite(df, measures)
            .agg(profiles.alias("columns"))
            .select(lit(table_name).alias("table_name"), inline("columns"))
        )

    return union_by_name(
        [profile_table(table_name, df) for table_name, df in tables.items()]
    )
