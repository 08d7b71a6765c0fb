"""Queries on weather stations and their rainfall."""

from pyspark.sql import DataFrame, SparkSession

from cropclimate.analytics import (
    analogs,
    rain_events,
    rain_neighbors,
    rain_series,
    rainfall,
    soil,
    stations,
    storms,
)
from cropclimate.operators import feeds, history
from cropclimate.plans import marts
from cropclimate.plans.views import RawViews
from cropclimate.sources.scratch import create_scratch_dir


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned, typed row per weather station."""
    return marts.build_station_directory(
        spark, data_dir, create_scratch_dir(spark, "marts")
    )


def active_stations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operating, opened and closed stations per state and year."""
    return stations.count_operating_by_year(RawViews(spark, data_dir).directory)


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five nearest neighbors."""
    return stations.find_nearest_stations(RawViews(spark, data_dir).directory)


def station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station to a physical site by clustering those within 300 m of each other."""
    return stations.cluster_station_sites(RawViews(spark, data_dir).directory)


def station_daily_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum valid readings per station and day."""
    return marts.build_daily_rainfall(
        spark, data_dir, create_scratch_dir(spark, "marts")
    )


def station_monthly_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly rainfall with its climatological normal."""
    return rainfall.compute_monthly_rainfall(RawViews(spark, data_dir).daily)


def state_annual_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and estimated total rainfall per state and year."""
    raw = RawViews(spark, data_dir)
    return rainfall.compute_state_annual_rainfall(raw.daily, raw.directory)


def state_season_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare growing-season rainfall per state and harvest year with the state's normal."""
    return RawViews(spark, data_dir).seasons


def rolling_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-, 30- and 90-day rainfall per station."""
    return rain_series.rolling_rainfall(RawViews(spark, data_dir).daily)


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dry spells of at least ten days."""
    return rain_series.dry_spells(RawViews(spark, data_dir).daily)


def rainfall_extreme_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual extreme-rainfall indices per station."""
    return rain_series.compute_extreme_indices(RawViews(spark, data_dir).daily)


def rainy_season_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the rainy season onset and any preceding false starts per station and year."""
    september_to_january = (9, 10, 11, 12, 1)
    daily = rainfall.compute_daily_rainfall(
        RawViews(spark, data_dir).readings, september_to_january
    )
    return rain_series.rainy_season_onset(daily)


def soil_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly soil water deficit and surplus per station."""
    return soil.soil_water_balance(RawViews(spark, data_dir).daily)


def rainfall_by_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rainfall by station and the catalog version in effect when it was recorded."""
    raw = RawViews(spark, data_dir)
    feed = feeds.STATIONS
    records = feeds.parse_feed_records(
        feeds.judge_responses(raw.read(feed.landing_table), feed), feed
    )
    return rain_series.aggregate_rainfall_by_version(
        raw.daily, history.station_history(records)
    )


def rainfall_gap_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each gauge's missing daily rainfall from nearby gauges."""
    raw = RawViews(spark, data_dir)
    return rain_neighbors.fill_gaps(raw.daily, raw.directory)


def neighbor_rainfall_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between each gauge and its nearest neighbors."""
    raw = RawViews(spark, data_dir)
    return rain_neighbors.compute_neighbor_agreement(raw.daily, raw.directory)


def gridded_monthly_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate monthly rainfall onto a half-degree grid."""
    raw = RawViews(spark, data_dir)
    return rain_neighbors.interpolate_rainfall_grid(raw.months, raw.directory)


def approx_rainfall_analogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most similar years at other stations for each station and year."""
    return analogs.find_nearest_profiles(
        analogs.build_annual_profiles(RawViews(spark, data_dir).months)
    )


def storm_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster heavy-rain days that are adjacent in space and time into storms."""
    raw = RawViews(spark, data_dir)
    return storms.storm_footprints(raw.daily, raw.directory)


def sowing_date_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the water deficit risk for a four-month crop per state and sowing date."""
    raw = RawViews(spark, data_dir)
    return soil.compute_sowing_risk(raw.daily, raw.directory)


def subdaily_rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each station's rain events (start, end, depth and peak) from timestamped readings."""
    responses = RawViews(spark, data_dir).read_downloads("reading_responses")
    return rain_events.detect_rain_events(
        rain_events.parse_timestamped_readings(responses)
    )
