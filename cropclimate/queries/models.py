"""Queries that fit a model and return its estimates or predictions."""

from pyspark.sql import DataFrame, SparkSession

from cropclimate.models import homogeneity, rain_extremes, yield_structure
from cropclimate.plans import training
from cropclimate.plans.views import RawViews
from cropclimate.sources.scratch import create_scratch_dir


def yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the long-term yield trend per crop and state."""
    return yield_structure.yield_trends(RawViews(spark, data_dir).fact)


def yield_state_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each yield with the value expected from its state and year effects."""
    return yield_structure.state_year_effects(RawViews(spark, data_dir).fact)


def yield_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2023 and 2024 yields from harvests through 2022 and growing-season rainfall."""
    return training.forecast_yields(
        spark, data_dir, create_scratch_dir(spark, "models")
    )


def crop_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of crop failure with a model trained on harvests through 2022."""
    return training.rate_failure_risk(
        spark, data_dir, create_scratch_dir(spark, "models")
    )


def survey_value_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the farm survey with suppressed production values imputed."""
    return training.complete_survey(
        spark, data_dir, create_scratch_dir(spark, "models")
    )


def next_day_rain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each station's day-ahead probability of rain from 2024 onward."""
    return training.forecast_wet_days(
        spark, data_dir, create_scratch_dir(spark, "models")
    )


def rainfall_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into five rainfall regimes."""
    return training.find_rainfall_regimes(
        spark, data_dir, create_scratch_dir(spark, "models")
    )


def rainfall_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10-, 25-, 50- and 100-year return levels of daily rainfall per state."""
    raw = RawViews(spark, data_dir)
    return rain_extremes.return_levels(raw.daily, raw.directory)


def standardized_precipitation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Standardized Precipitation Index (SPI) per station and month."""
    raw = RawViews(spark, data_dir)
    return rain_extremes.standardized_precipitation_index(raw.months, raw.directory)


def drought_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each station's droughts from the SPI, with their duration, intensity and magnitude."""
    return rain_extremes.drought_events(
        standardized_precipitation_index(spark, data_dir)
    )


def gauge_break_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each gauge's most likely change-point month relative to other gauges in its state."""
    raw = RawViews(spark, data_dir)
    return homogeneity.detect_break_points(raw.months, raw.directory)


def rainfall_surface_kriging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly rainfall and uncertainty on a half-degree grid, including ungauged areas."""
    return training.map_rainfall(spark, data_dir, create_scratch_dir(spark, "models"))
