"""Jobs that build cleaned and derived data marts for analysts. Each table is fully overwritten."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropclimate.analytics import audits, crop_weather, rainfall, sketches, survey
from cropclimate.errors import ReconciliationError
from cropclimate.operators import feeds, gold, history, staging
from cropclimate.plans.steps import quarantining, run_concurrently
from cropclimate.plans.views import RawViews
from cropclimate.sources.folders import TableCatalog
from cropclimate.sources.scratch import materialize


def build_station_directory(
    spark: SparkSession, raw_dir: str, target_dir: str
) -> DataFrame:
    """Write and return one cleaned row per weather station."""
    directory = RawViews(spark, raw_dir).directory
    return TableCatalog(spark, target_dir).table("station_directory").replace(directory)


def build_station_history(
    spark: SparkSession, landing_dir: str, target_dir: str
) -> DataFrame:
    """Write and return each station's version history, built from all landed catalog downloads."""
    feed = feeds.STATIONS
    validated = feeds.judge_responses(
        TableCatalog(spark, landing_dir).read(feed.landing_table), feed
    )
    versions = history.station_history(feeds.parse_feed_records(validated, feed))
    return TableCatalog(spark, target_dir).table("station_history").replace(versions)


def build_daily_rainfall(
    spark: SparkSession, raw_dir: str, target_dir: str
) -> DataFrame:
    """Write and return daily rainfall per station, quarantining invalid readings."""
    raw = RawViews(spark, raw_dir)
    target = TableCatalog(spark, target_dir)
    with quarantining(
        target, "raw_weather_measurement", rainfall.get_invalid_readings(raw.readings)
    ):
        return target.table("station_daily_rainfall").replace(raw.daily)


def stage_survey(spark: SparkSession, raw_dir: str, staging_dir: str) -> DataFrame:
    """Write and return the farm survey by product, state and year, quarantining rejected rows."""
    raw = RawViews(spark, raw_dir)
    target = TableCatalog(spark, staging_dir)
    with quarantining(target, "raw_ibge_pam", survey.get_rejected_figures(raw.survey)):
        return target.table("survey_annual_production").replace(raw.survey_annual)


def build_climate_panel(spark: SparkSession, raw_dir: str, gold_dir: str) -> DataFrame:
    """Write and return all harvests joined to state climate facts and growing-season rainfall."""
    raw = RawViews(spark, raw_dir)
    production, climate, season_rainfall = run_concurrently(
        spark,
        lambda: materialize(raw.production),
        lambda: materialize(staging.stg_climate_by_state(raw.stations, raw.readings)),
        lambda: materialize(raw.seasons),
    )
    dim_state = gold.dim_state(production)
    dim_time = gold.dim_time(production)
    climate_fact = materialize(gold.fct_annual_climate(climate, dim_state, dim_time))
    panel = crop_weather.climate_panel(
        gold.production_measures(production), climate_fact, season_rainfall
    )
    return (
        TableCatalog(spark, gold_dir).table("production_climate_panel").replace(panel)
    )


def audit_harvest(spark: SparkSession, raw_dir: str, target_dir: str) -> DataFrame:
    """Report outcomes for all raw harvest rows; fail if tonnage does not match the fact table."""
    raw = RawViews(spark, raw_dir)
    report = TableCatalog(spark, target_dir).report("harvest_fates")

    def sum_tonnes(df: DataFrame) -> float:
        return df.agg(F.sum("production_ton")).first()[0] or 0.0

    audit_tonnes, fact_tonnes = run_concurrently(
        spark,
        lambda: sum_tonnes(
            report.replace(audits.audit_harvest_outcomes(raw.harvest)).filter(
                "fate = 'in_fact'"
            )
        ),
        lambda: sum_tonnes(raw.fact),
    )
    if not math.isclose(audit_tonnes, fact_tonnes, rel_tol=1e-9):
        raise ReconciliationError(
            f"the audit finds {audit_tonnes} t in the fact, which holds {fact_tonnes} t"
        )
    return report.read()


def build_reporting_coverage(
    spark: SparkSession, raw_dir: str, target_dir: str
) -> DataFrame:
    """Write one mergeable coverage sketch per month and return the coverage estimates."""
    monthly_sketches = sketches.build_monthly_coverage_sketches(
        RawViews(spark, raw_dir).readings
    )
    saved_sketches = (
        TableCatalog(spark, target_dir)
        .table("coverage_sketches")
        .replace(monthly_sketches)
    )
    return sketches.estimate_reporting_coverage(saved_sketches)
