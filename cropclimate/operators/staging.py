"""The staging layer: yearly production per crop and state, and climate per state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, substring, when

from cropclimate.functions.crops import staged_crop_name
from cropclimate.functions.dates import leading_year
from cropclimate.functions.numbers import finite
from cropclimate.functions.seasons import staged_year
from cropclimate.functions.text import clean_code
from cropclimate.operators.common import with_columns_no_inline

PRODUCTION_KEY = ("year", "crop_name", "state_code")
CLIMATE_KEY = ("state_code", "year")

# The raw columns that staging reads.
REQUIRED_COLUMNS = {
    "raw_crop_harvest": (
        "produto",
        "safra",
        "uf",
        "area_plantada_mil_ha",
        "producao_mil_ton",
    ),
    "raw_weather_station": (
        "cd_estacao",
        "sg_estado",
        "tp_estacao",
        "dt_inicio_operacao",
        "cd_situacao",
    ),
    "raw_weather_measurement": ("cd_estacao", "measurement_date", "precip_mm"),
}


def has_production() -> Column:
    """Return whether a raw harvest row has finite, positive production."""
    return expr("producao_mil_ton > 0 AND producao_mil_ton < double('inf')")


def has_bad_season() -> Column:
    """Return whether a row from :func:`with_staging_columns` has an unparseable season label."""
    return expr("safra IS NOT NULL AND year IS NULL")


def with_staging_columns(harvest: DataFrame) -> DataFrame:
    """Add the staging key columns and measures in hectares and tonnes to raw harvest rows.

    ``harvested_area_ha`` is the established column name, but the publisher reports planted area.
    """
    keyed_df = with_columns_no_inline(
        harvest,
        year=staged_year("safra"),
        crop_name=staged_crop_name("produto"),
        state_code=clean_code("uf"),
    )
    return keyed_df.withColumns(
        {
            "harvested_area_ha": finite("area_plantada_mil_ha") * 1000,
            "production_ton": finite("producao_mil_ton") * 1000,
        }
    )


def staged_harvest(harvest: DataFrame) -> DataFrame:
    """Return the valid raw harvest rows with staging key columns and measures added."""
    return with_staging_columns(harvest.filter(has_production())).filter(
        ~has_bad_season()
    )


def rejected_harvest(harvest: DataFrame) -> DataFrame:
    """Return rows that have production but are rejected for an unparseable season label."""
    with_year_df = harvest.filter(has_production()).withColumn(
        "year", staged_year("safra")
    )
    return (
        with_year_df.filter(has_bad_season())
        .drop("year")
        .withColumn("reason", lit("bad_season"))
    )


def total_production(staged: DataFrame) -> DataFrame:
    """Sum area and production by year, crop and state. Safe to apply to partial aggregates."""
    return staged.groupBy(*PRODUCTION_KEY).agg(
        F.sum("harvested_area_ha").alias("harvested_area_ha"),
        F.sum("production_ton").alias("production_ton"),
    )


def stg_production(harvest: DataFrame) -> DataFrame:
    """Sum yearly area and production by crop and state, including duplicates and null keys."""
    return total_production(staged_harvest(harvest))


def listing_state_code() -> Column:
    """Return a catalog row's state code: null if null or empty, but '' if whitespace-only."""
    return when(col("sg_estado") != "", clean_code("sg_estado"))


def _listings_with_state(stations: DataFrame) -> DataFrame:
    return stations.filter("sg_estado != ''").withColumn(
        "state_code", listing_state_code()
    )


def station_start_counts(
    stations: DataFrame, automatic: str = "T", manual: str = "M", active: str = "Ativa"
) -> DataFrame:
    """Count catalog rows by state and start year, matching type and status labels exactly."""
    return (
        _listings_with_state(stations)
        .withColumn("year", leading_year("dt_inicio_operacao"))
        .filter("year IS NOT NULL")
        .groupBy(*CLIMATE_KEY)
        .agg(
            count("cd_estacao").alias("station_count"),
            count_if(col("tp_estacao") == automatic).alias("automatic_stations"),
            count_if(col("tp_estacao") == manual).alias("manual_stations"),
            count_if(col("cd_situacao") == active).alias("active_stations"),
        )
    )


def merge_rain_totals(totals: DataFrame, *by: str) -> DataFrame:
    """Sum partial rainfall totals by station, year and any additional ``by`` columns."""
    return totals.groupBy(*by, "cd_estacao", "year").agg(
        F.sum("rain_mm").alias("rain_mm"), F.sum("readings").alias("readings")
    )


def station_year_totals(readings: DataFrame, *by: str) -> DataFrame:
    """Sum and count finite readings by station and year, including negative values."""
    # Group by the date prefix and parse the year after aggregating, to avoid parsing every row.
    totals = (
        readings.filter("cd_estacao IS NOT NULL AND abs(precip_mm) < double('inf')")
        .groupBy(
            *by, "cd_estacao", substring("measurement_date", 1, 4).alias("year_text")
        )
        .agg(F.sum("precip_mm").alias("rain_mm"), count("*").alias("readings"))
    )
    with_year_df = with_columns_no_inline(
        totals, year=leading_year("year_text")
    ).filter("year IS NOT NULL")
    return with_year_df.select(*by, "cd_estacao", "year", "rain_mm", "readings")


def state_mean_rain(stations: DataFrame, totals: DataFrame) -> DataFrame:
    """Return mean rainfall per reading by state and year; a station listed twice counts twice.

    Both sides are pre-aggregated by station, so neither high-volume stations nor duplicate
    catalog rows increase the size of the join.
    """
    listing_counts = (
        _listings_with_state(stations).groupBy("cd_estacao", "state_code").count()
    )
    return (
        totals.join(listing_counts, "cd_estacao")
        .groupBy(*CLIMATE_KEY)
        .agg(
            expr(
                "sum(rain_mm * count) / sum(double(readings) * count) AS avg_precip_mm"
            )
        )
    )


def climate_from_totals(
    stations: DataFrame, totals: DataFrame, **labels: str
) -> DataFrame:
    """Compute :func:`stg_climate_by_state` from the output of :func:`station_year_totals`."""
    counts = station_start_counts(stations, **labels)
    return counts.join(state_mean_rain(stations, totals), list(CLIMATE_KEY), "left")


def stg_climate_by_state(
    stations: DataFrame, readings: DataFrame, **labels: str
) -> DataFrame:
    """Return station counts by state and start year, with that year's mean rainfall per reading.

    Years in which none of a state's stations started are omitted. ``labels`` overrides the type
    and status values matched by :func:`station_start_counts`.
    """
    return climate_from_totals(stations, station_year_totals(readings), **labels)
