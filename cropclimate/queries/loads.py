"""Queries on landed downloads: validation, loads and merges."""

from pyspark.sql import DataFrame, SparkSession

from cropclimate.analytics import feed_audits
from cropclimate.operators import downloads, feeds, sheets
from cropclimate.plans import fetch, ingest, marts, upserts
from cropclimate.schemas import source_columns
from cropclimate.sources.folders import TableCatalog
from cropclimate.sources.requests import build_history_requests
from cropclimate.sources.scratch import create_scratch_dir


def _read_valid_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    workbooks = TableCatalog(spark, data_dir).read_downloads(ingest.WORKBOOKS)
    return downloads.filter_valid(downloads.judge_workbooks(workbooks))


def _read_responses(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    landing = TableCatalog(spark, data_dir)
    return {
        feed.name: landing.read_downloads(feed.landing_table) for feed in feeds.FEEDS
    }


def download_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each landed download."""
    return ingest.validate_downloads(spark, data_dir, create_scratch_dir(spark, "raw"))


def ingest_crop_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw harvest table from each crop's latest workbook."""
    raw_df = ingest.load_crop_workbooks(
        spark, data_dir, create_scratch_dir(spark, "raw")
    )
    return raw_df.select(*source_columns("raw_crop_harvest"))


def ingest_weather_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw station table from the latest catalog pages."""
    raw_df = ingest.load_weather_stations(
        spark, data_dir, create_scratch_dir(spark, "raw")
    )
    return raw_df.select(*source_columns("raw_weather_station"))


def ingest_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw reading table from the full history of each station in the catalog."""
    raw_df = ingest.load_weather(spark, data_dir, create_scratch_dir(spark, "raw"))
    return raw_df.select(*source_columns("raw_weather_measurement"))


def ingest_farm_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw farm-survey table from the latest response pages."""
    raw_df = ingest.load_farm_survey(spark, data_dir, create_scratch_dir(spark, "raw"))
    return raw_df.select(*source_columns("raw_ibge_pam"))


def sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the position, text and value of each state-by-season cell in the valid workbooks."""
    return sheets.sheet_cells(_read_valid_workbooks(spark, data_dir))


def sheet_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbook subtotals that differ from the sum of their state rows."""
    return sheets.subtotal_mismatches(_read_valid_workbooks(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types observed in each feed."""
    return feed_audits.detect_schema_drift(_read_responses(spark, data_dir))


def unreadable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unparseable values in numeric fields, which are loaded as nulls."""
    workbooks = _read_valid_workbooks(spark, data_dir)
    return feed_audits.unreadable_numbers(workbooks, _read_responses(spark, data_dir))


def season_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each workbook column header with its parsed season and year, if any."""
    return feed_audits.audit_season_headers(_read_valid_workbooks(spark, data_dir))


def station_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request table for fetching each stored station's rainfall history."""
    return build_history_requests(
        TableCatalog(spark, data_dir).read("raw_weather_station")
    )


def reading_fetch_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each station's history request as completed, pending retry or new."""
    return fetch.resume_reading_fetch(
        spark, data_dir, data_dir, create_scratch_dir(spark, "fetch")
    )


def harvest_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw harvest table after appending each valid workbook exactly once."""
    return upserts.append_new_workbooks(
        spark, data_dir, data_dir, create_scratch_dir(spark, "raw")
    )


def harvest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the workbooks and return the current harvest row per crop, season and state."""
    return upserts.upsert_harvest(
        spark, data_dir, data_dir, create_scratch_dir(spark, "current")
    )


def station_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest catalog and return the current row per station."""
    return upserts.upsert_stations(
        spark, data_dir, data_dir, create_scratch_dir(spark, "current")
    )


def reading_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading table after overwriting or inserting the refetched station-days."""
    return upserts.backfill_readings(
        spark, data_dir, data_dir, create_scratch_dir(spark, "current")
    )


def survey_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the farm-survey values that the landed release adds, fills, revises or withdraws."""
    return upserts.upsert_survey(
        spark, data_dir, data_dir, create_scratch_dir(spark, "current")
    )


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's SCD Type 2 history, with validity periods, from all catalog downloads."""
    return marts.build_station_history(
        spark, data_dir, create_scratch_dir(spark, "marts")
    )
