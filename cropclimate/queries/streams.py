"""Queries that run a streaming job over all available data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from cropclimate.sources.scratch import create_scratch_dir
from cropclimate.streaming import harvest, monitoring, rainfall, responses


def stream_reading_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the readings from all valid responses, appending each exactly once."""
    return responses.ingest_readings(
        spark, data_dir, create_scratch_dir(spark, "stream")
    )


def stream_station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for each new station and each station status change."""
    return responses.publish_station_changes(
        spark, data_dir, create_scratch_dir(spark, "stream")
    )


def stream_harvest_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate national production per crop and year from the latest value of each estimate."""
    return harvest.track_national_estimates(
        spark, data_dir, create_scratch_dir(spark, "stream")
    )


def stream_state_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily rainfall per state, updating it for late-arriving readings."""
    return rainfall.track_state_rainfall(
        spark, data_dir, create_scratch_dir(spark, "stream")
    )


def stream_heavy_rain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each three-day window in which a station's rainfall reaches 100 mm."""
    return rainfall.raise_heavy_rain_alerts(
        spark, data_dir, create_scratch_dir(spark, "stream")
    )


def stream_station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ongoing and resolved station outages longer than eight days."""
    return monitoring.detect_outages(
        spark, data_dir, create_scratch_dir(spark, "stream")
    )


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival delay of readings per load date."""
    return monitoring.monitor_lateness(
        spark, data_dir, create_scratch_dir(spark, "stream")
    )
