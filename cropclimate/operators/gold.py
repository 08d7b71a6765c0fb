"""The gold layer: two fact tables and three dimensions. All dimensions derive from production."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, coalesce, col, lag, when

from cropclimate.functions.crops import crop_label, published_yield
from cropclimate.functions.seasons import decade
from cropclimate.functions.states import state_name, state_region
from cropclimate.operators.common import any_null

SERIES_KEY = ("state_code", "crop_name")
FACT_KEY = ("year", *SERIES_KEY)

_TIME_AND_STATE = ("year", "decade", "state_code", "state_name", "region")


def series_window() -> WindowSpec:
    """Return a window partitioned by state and crop, ordered by year.

    Years have four digits, so each partition is small.
    """
    return Window.partitionBy(*SERIES_KEY).orderBy("year")


def dim_state(production: DataFrame) -> DataFrame:
    """Build the state dimension (code, name and region) from staged production."""
    return (
        production.select("state_code")
        .distinct()
        .withColumns(
            {
                "state_name": state_name("state_code"),
                "region": state_region("state_code"),
            }
        )
    )


def dim_crop(production: DataFrame) -> DataFrame:
    """Build the crop dimension (name and display label) from staged production."""
    crops = production.select("crop_name").distinct()
    return crops.withColumn("crop_label", crop_label("crop_name"))


def dim_time(production: DataFrame) -> DataFrame:
    """Build the time dimension (year and decade) from staged production.

    Years range from 0 to 10,098, so this is the only dimension that is always safe to broadcast.
    """
    return (
        production.select("year").distinct().withColumn("decade", decade(col("year")))
    )


def production_measures(production: DataFrame) -> DataFrame:
    """Compute the production fact without dimension attributes, which most analyses do not need.

    ``yoy_change`` is in tonnes, relative to the previous available year.
    """
    tonnes = col("production_ton")
    return production.filter(~any_null(*FACT_KEY)).select(
        *FACT_KEY,
        "harvested_area_ha",
        tonnes,
        published_yield(tonnes, col("harvested_area_ha")).alias("yield_ton_per_ha"),
        (tonnes - lag(tonnes).over(series_window())).alias("yoy_change"),
    )


def _join_dimensions(
    measures: DataFrame, states: DataFrame, crops: DataFrame, years: DataFrame
) -> DataFrame:
    """Join production measures to their three dimensions.

    State codes and crop names are not validated, so their dimensions can grow with the data.
    They have no broadcast hint: Spark broadcasts them only if their stored size allows it.
    """
    value_cols = [name for name in measures.columns if name not in FACT_KEY]
    return (
        measures.join(states, "state_code")
        .join(crops, "crop_name")
        .join(broadcast(years), "year")
        .select(*_TIME_AND_STATE, "crop_name", "crop_label", *value_cols)
    )


def fct_annual_production(
    production: DataFrame, states: DataFrame, crops: DataFrame, years: DataFrame
) -> DataFrame:
    """Return area, production, yield and change per year, state and crop, with all labels."""
    return _join_dimensions(production_measures(production), states, crops, years)


def changed_facts(
    production: DataFrame, increment: DataFrame, fact: DataFrame, *dimensions: DataFrame
) -> DataFrame:
    """Return the rows to upsert into the production fact for a staged increment.

    ``production`` and the state, crop and time dimensions already include the increment;
    ``fact`` does not. Only the affected series are recomputed. ``refresh_action`` is
    'inserted', 'updated', or 'shifted' if only the baseline year for ``yoy_change`` changed.
    """
    key = list(FACT_KEY)
    changes = increment.join(
        fact.selectExpr(*key, "'updated' AS change"), key, "left"
    ).selectExpr(*key, "coalesce(change, 'inserted') AS change")
    previous_changed = lag("change").over(series_window()).isNotNull()
    action = coalesce("change", when(previous_changed, "shifted"))
    measures = production_measures(production.join(increment, list(SERIES_KEY), "semi"))
    flagged = measures.join(changes, key, "left").withColumn("refresh_action", action)
    return _join_dimensions(
        flagged.filter("refresh_action IS NOT NULL").drop("change"), *dimensions
    )


def fct_annual_climate(
    climate: DataFrame, states: DataFrame, years: DataFrame
) -> DataFrame:
    """Return station counts and mean precipitation per year and state found in the dimensions."""
    return (
        climate.join(broadcast(years), "year")
        .join(states, "state_code")
        .select(
            *_TIME_AND_STATE,
            "station_count",
            "automatic_stations",
            "manual_stations",
            "active_stations",
            "avg_precip_mm",
        )
    )
