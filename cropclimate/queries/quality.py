"""Queries on data quality: cleaning rules, audits and approximate monitoring metrics."""

from pyspark.sql import DataFrame, SparkSession

from cropclimate.analytics import audits, sketches
from cropclimate.plans import marts
from cropclimate.plans.views import RawViews
from cropclimate.schemas import RAW_TABLES
from cropclimate.sources.scratch import create_scratch_dir


def state_code_normalization(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Map each raw state value to its code; ``strict`` raises on null or blank values."""
    raw = RawViews(spark, data_dir)
    return audits.audit_state_codes(raw.harvest, raw.stations, raw.survey, strict)


def harvest_year_parsing(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List each season label's strictly parsed and staged year; ``strict`` raises if invalid."""
    return audits.audit_harvest_years(RawViews(spark, data_dir).harvest, strict)


def crop_name_normalization(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Map each crop label to its normalized name; ``strict`` raises on null labels."""
    raw = RawViews(spark, data_dir)
    return audits.audit_crop_names(raw.harvest, raw.survey, strict)


def unrounded_yield_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the computed and reported yield of each raw harvest row."""
    return audits.audit_reported_yields(RawViews(spark, data_dir).harvest)


def harvest_staging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each raw harvest row in the production fact pipeline."""
    return marts.audit_harvest(spark, data_dir, create_scratch_dir(spark, "marts"))


def climate_fact_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which readings are retained or dropped in the climate fact pipeline."""
    raw = RawViews(spark, data_dir)
    return audits.audit_reading_outcomes(raw.production, raw.stations, raw.readings)


def reading_quality_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, invalid values, gaps and stuck-sensor days per gauge."""
    raw = RawViews(spark, data_dir)
    return audits.audit_reading_quality(raw.stations, raw.readings)


def approx_rainfall_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of rainfall readings per state and calendar month."""
    raw = RawViews(spark, data_dir)
    return sketches.compute_reading_quantiles(raw.readings, raw.directory)


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting stations and station-days per month, per year and overall."""
    return marts.build_reporting_coverage(
        spark, data_dir, create_scratch_dir(spark, "marts")
    )


def approx_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter stations that account for at least 2 percent of a year's readings."""
    return sketches.find_heavy_hitter_stations(RawViews(spark, data_dir).readings)


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: nulls, distinct values, range and median."""
    raw = RawViews(spark, data_dir)
    return sketches.profile_tables({name: raw.read(name) for name in RAW_TABLES})
