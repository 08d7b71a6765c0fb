"""Analyses that join harvests with growing-season rainfall.

``seasons`` is the result of :func:`cropclimate.analytics.rainfall.state_season_rainfall`.
It has at most 27 states times 201 years, so it is broadcast to avoid shuffling the fact table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    regr_intercept,
    regr_slope,
    when,
)

from cropclimate.analytics.harvests import (
    TONNE_TOLERANCE,
    crop_failure_years,
    with_baselines,
)
from cropclimate.functions.numbers import correlation, snap_to_zero
from cropclimate.functions.states import state_region
from cropclimate.operators.gold import FACT_KEY

STATE_YEAR_KEY = ["year", "state_code"]


def with_rain_ratio(
    harvests: DataFrame, seasons: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the season's ``rain_ratio`` to each harvest, dropping rows without one by default."""
    rain_ratios = seasons.filter("rain_ratio IS NOT NULL").select(
        *STATE_YEAR_KEY, "rain_ratio"
    )
    return harvests.join(broadcast(rain_ratios), STATE_YEAR_KEY, how)


def with_climate_fact(fact: DataFrame, climate_fact: DataFrame) -> DataFrame:
    """Left join each state-year's station count and mean rainfall onto the production fact."""
    climate_columns = ["station_count", "avg_precip_mm"]
    joined = fact.join(
        climate_fact.select(*STATE_YEAR_KEY, *climate_columns), STATE_YEAR_KEY, "left"
    )
    return joined.select(*fact.columns, *climate_columns)


def climate_panel(
    fact: DataFrame, climate_fact: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Enrich each harvest with its state's climate fact and current and previous season's rain."""
    lagged_seasons = seasons.selectExpr(
        "year + 1 AS year", "state_code", "season_rain_mm AS previous_season_rain_mm"
    )
    return (
        with_climate_fact(fact, climate_fact)
        .join(broadcast(seasons), STATE_YEAR_KEY, "left")
        .join(broadcast(lagged_seasons), STATE_YEAR_KEY, "left")
        .select(
            *FACT_KEY,
            state_region("state_code").alias("region"),
            "production_ton",
            "yield_ton_per_ha",
            "yoy_change",
            "station_count",
            "avg_precip_mm",
            "season_rain_mm",
            "rain_ratio",
            "previous_season_rain_mm",
        )
    )


def compute_yield_sensitivity(
    fact: DataFrame, seasons: DataFrame, min_pairs: int = 3
) -> DataFrame:
    """Fit a least-squares regression of relative yield on relative growing-season rain per crop."""
    rain_varies = expr("max(rain_ratio) - min(rain_ratio) >= 1e-6")
    yield_varies = expr("max(yield_ratio) - min(yield_ratio) >= 1e-6")
    regression_stats = {
        "slope": regr_slope("yield_ratio", "rain_ratio"),
        "intercept": regr_intercept("yield_ratio", "rain_ratio"),
        "correlation": when(yield_varies, correlation("yield_ratio", "rain_ratio")),
    }
    return (
        with_rain_ratio(crop_failure_years(fact), seasons)
        .groupBy("crop_name")
        .agg(
            count("*").alias("pairs"),
            expr("bigint(size(collect_set(state_code))) AS states"),
            *(
                when(rain_varies, snap_to_zero(value, 1e-9)).alias(name)
                for name, value in regression_stats.items()
            ),
        )
        .filter(col("pairs") >= min_pairs)
    )


def compute_drought_exposure(
    fact: DataFrame, seasons: DataFrame, dry_ratio: float = 0.8
) -> DataFrame:
    """Compute production and shortfall in tonnes in states with a dry season, by crop and year."""
    shortfall_sql = "greatest(baseline_yield * harvested_area_ha - production_ton, 0)"
    dry_shortfall = expr(f"sum(if(is_dry, {shortfall_sql}, 0))")
    return (
        with_rain_ratio(with_baselines(fact), seasons)
        .withColumn("is_dry", F.round("rain_ratio", 6) < dry_ratio)
        .groupBy("year", "crop_name")
        .agg(
            F.sum("production_ton").alias("covered_ton"),
            count_if("is_dry").alias("dry_states"),
            expr("sum(if(is_dry, production_ton, 0)) AS exposed_ton"),
            expr(
                "sum(if(is_dry, production_ton, 0)) / sum(production_ton) AS exposed_share"
            ),
            snap_to_zero(dry_shortfall, TONNE_TOLERANCE).alias("shortfall_ton"),
        )
    )
