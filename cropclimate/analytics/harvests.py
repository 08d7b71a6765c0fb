"""Analyses of the production fact table.

``fact`` is ``fct_annual_production`` or just its measures. Window partitions cover one series, or
one crop and year across the 27 states, so they stay small regardless of the number of crops.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    lag,
    percentile,
    row_number,
    struct,
    try_divide,
    zeroifnull,
)

from cropclimate.functions.crops import planting_number, unrounded_yield
from cropclimate.functions.numbers import snap_to_zero
from cropclimate.functions.seasons import decade
from cropclimate.functions.states import is_state, state_region
from cropclimate.operators.common import any_null
from cropclimate.operators.gold import FACT_KEY, series_window
from cropclimate.operators.merges import HARVEST_KEY
from cropclimate.operators.staging import staged_harvest

FAILURE_RATIO = 0.8
TONNE_TOLERANCE = 1e-6


def with_yields(fact: DataFrame) -> DataFrame:
    """Return the fact rows that have a positive area, with unrounded ``yield_ton_per_ha``."""
    return fact.filter("harvested_area_ha > 0").select(
        *FACT_KEY,
        "harvested_area_ha",
        "production_ton",
        unrounded_yield("production_ton", "harvested_area_ha").alias(
            "yield_ton_per_ha"
        ),
    )


def build_production_rollup(fact: DataFrame) -> DataFrame:
    """Roll up totals and area-weighted yield per decade by state, region and country.

    Each level has one row per crop and an all-crops total with null ``crop_name``.
    """
    geo_groupings = (["region", "state_code"], ["region"], [])
    grouping_sets = [
        ["decade", *geo, *crop] for geo in geo_groupings for crop in (["crop_name"], [])
    ]
    geo_level_sql = """CASE WHEN grouping(state_code) = 0 THEN 'state'
        WHEN grouping(region) = 0 THEN 'region' ELSE 'country' END"""
    return (
        fact.withColumns(
            {"decade": decade(col("year")), "region": state_region("state_code")}
        )
        .groupingSets(grouping_sets, "decade", "region", "state_code", "crop_name")
        .agg(
            expr(geo_level_sql).alias("geo_level"),
            count("*").alias("fact_rows"),
            F.sum("production_ton").alias("production_ton"),
            expr(
                "sum(harvested_area_ha) FILTER (WHERE harvested_area_ha > 0) AS area_ha"
            ),
            expr(
                "sum(production_ton) FILTER (WHERE harvested_area_ha > 0) AS ton_on_area"
            ),
        )
        .selectExpr(
            "decade",
            "geo_level",
            "region",
            "state_code",
            "crop_name",
            "fact_rows",
            "production_ton",
            "area_ha",
            "ton_on_area / area_ha AS yield_ton_per_ha",
        )
    )


def top_producing_states(fact: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top states per crop and year with their shares and the Herfindahl index."""
    crop_year_window = Window.partitionBy("crop_name", "year")
    rank_window = crop_year_window.orderBy(desc("production_ton"), "state_code")
    return (
        fact.filter(is_state("state_code"))
        .withColumn(
            "share",
            col("production_ton") / F.sum("production_ton").over(crop_year_window),
        )
        .select(
            "crop_name",
            "year",
            row_number().over(rank_window).alias("state_rank"),
            "state_code",
            "production_ton",
            "share",
            F.sum("share").over(rank_window).alias("cumulative_share"),
            count("*").over(crop_year_window).alias("producing_states"),
            expr("sum(share * share)").over(crop_year_window).alias("concentration"),
        )
        .filter(col("state_rank") <= top_n)
    )


def decompose_growth(fact: DataFrame) -> DataFrame:
    """Decompose each year-over-year change in production into area and yield effects."""
    production, area, crop_yield = map(
        col, ("production_ton", "harvested_area_ha", "yield_ton_per_ha")
    )
    prev = col("before")
    change = snap_to_zero(production - prev.production_ton, TONNE_TOLERANCE)
    area_effect = snap_to_zero(
        (area - prev.harvested_area_ha) * prev.yield_ton_per_ha, TONNE_TOLERANCE
    )
    yield_effect = snap_to_zero(
        (crop_yield - prev.yield_ton_per_ha) * area, TONNE_TOLERANCE
    )
    return (
        with_yields(fact)
        .withColumn(
            "before",
            lag(struct("year", production, area, crop_yield)).over(series_window()),
        )
        .filter("before.year = year - 1")
        .select(
            *FACT_KEY,
            change.alias("change_ton"),
            (change / prev.production_ton).alias("growth_rate"),
            area_effect.alias("area_effect_ton"),
            yield_effect.alias("yield_effect_ton"),
        )
    )


def with_baselines(fact: DataFrame) -> DataFrame:
    """Add the unrounded yield and the mean yield of the previous five calendar years to each row.

    ``baseline_yield`` and ``yield_ratio`` are null unless the row and at least three of those
    years have a yield. ``best_earlier_yield`` is the maximum over all prior years in the series.
    """
    current_yield = expr(
        "if(harvested_area_ha > 0, production_ton / harvested_area_ha, NULL)"
    )
    baseline_window = series_window().rangeBetween(-5, -1)
    history_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    baseline_sql = (
        "if(baseline_years >= 3 AND harvested_area_ha > 0, baseline_yield, NULL)"
    )
    return (
        fact.withColumn("yield_ton_per_ha", current_yield)
        .withColumns(
            {
                "baseline_yield": avg("yield_ton_per_ha").over(baseline_window),
                "baseline_years": count("yield_ton_per_ha").over(baseline_window),
                "best_earlier_yield": F.max("yield_ton_per_ha").over(history_window),
            }
        )
        .withColumn("baseline_yield", expr(baseline_sql))
        .withColumn("yield_ratio", try_divide("yield_ton_per_ha", "baseline_yield"))
    )


def is_failure() -> Column:
    """Check whether ``yield_ratio`` from :func:`with_baselines` is below the failure threshold."""
    return F.round("yield_ratio", 6) < FAILURE_RATIO


def crop_failure_years(fact: DataFrame) -> DataFrame:
    """Compare each yield with its baseline and flag crop failures and record highs."""
    return (
        with_baselines(fact)
        .filter("baseline_yield IS NOT NULL")
        .select(
            *FACT_KEY,
            "yield_ton_per_ha",
            "baseline_yield",
            "baseline_years",
            "yield_ratio",
            is_failure().alias("is_failure"),
            expr("yield_ton_per_ha - best_earlier_yield > 1e-6 AS is_record"),
        )
    )


def compute_planting_shares(harvest: DataFrame) -> DataFrame:
    """Split production by first, second and third planting, using raw labels that staging merges.

    Includes crops with at least one label that specifies a planting; planting 0 means unspecified.
    """
    valid_rows = harvest.filter(~any_null(*HARVEST_KEY))
    plantings = valid_rows.withColumn("planting", planting_number("produto"))
    crops = (
        staged_harvest(plantings.filter("planting > 0")).select("crop_name").distinct()
    )
    total_production = F.sum("production_ton").over(Window.partitionBy(*FACT_KEY))
    return (
        staged_harvest(plantings)
        .groupBy(*FACT_KEY, "planting")
        .agg(F.sum("production_ton").alias("production_ton"))
        .join(crops, "crop_name")
        .select(*FACT_KEY, "planting", "production_ton")
        .withColumn("share", col("production_ton") / total_production)
    )


def state_crop_mix(fact: DataFrame) -> DataFrame:
    """Compute the leading crop by area, diversity and year-over-year mix shift per state and year.

    The number of crops per state is unbounded, so they are never collected. The shift (half the
    sum of absolute share differences) equals the share lost by declining crops, which needs
    only each series' next row and the state totals: at most 27 rows a year, safe to broadcast.
    """
    areas = with_yields(fact).filter(is_state("state_code"))
    totals = areas.groupBy("state_code", "year").agg(
        F.sum("harvested_area_ha").alias("area_ha")
    )
    next_year_window = (
        Window.partitionBy("state_code").orderBy("year").rangeBetween(1, 1)
    )
    totals = totals.withColumn("next_area_ha", F.sum("area_ha").over(next_year_window))
    next_area = F.sum("harvested_area_ha").over(series_window().rangeBetween(1, 1))
    prev_year_window = (
        Window.partitionBy("state_code").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        areas.withColumn("next_ha", zeroifnull(next_area))
        .join(broadcast(totals), ["state_code", "year"])
        .withColumn("share", expr("harvested_area_ha / area_ha"))
        .groupBy("state_code", "year")
        .agg(
            count("*").alias("crops"),
            F.max("area_ha").alias("area_ha"),
            expr(
                "min_by(crop_name, struct(-harvested_area_ha, crop_name)) AS leading_crop"
            ),
            F.max("share").alias("leading_share"),
            expr("1 / sum(share * share) AS effective_crops"),
            expr(
                "least(sum(greatest(share - next_ha / next_area_ha, 0)), 1) AS given_up"
            ),
        )
        .withColumn("mix_shift", F.max("given_up").over(prev_year_window))
        .drop("given_up")
    )


def compute_yield_gap(
    fact: DataFrame, frontier_quantile: float = 0.9, min_states: int = 5
) -> DataFrame:
    """Estimate each state's potential production at the frontier yield for that crop and year."""
    crop_year_window = Window.partitionBy("crop_name", "year")
    return (
        with_yields(fact)
        .filter(is_state("state_code"))
        .withColumns(
            {
                "states": count("*").over(crop_year_window),
                "frontier_yield": percentile(
                    "yield_ton_per_ha", frontier_quantile
                ).over(crop_year_window),
            }
        )
        .filter(col("states") >= min_states)
        .selectExpr(
            *FACT_KEY,
            "production_ton",
            "yield_ton_per_ha",
            "frontier_yield",
            "yield_ton_per_ha / frontier_yield AS attainment",
            "greatest(production_ton, harvested_area_ha * frontier_yield) AS potential_ton",
        )
    )
