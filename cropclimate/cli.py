"""Command-line interface: run a job on given paths, or a predefined query on a data directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from cropclimate.errors import CropClimateError
from cropclimate.models.kriging import Extent
from cropclimate.plans import (
    fetch,
    housekeeping,
    incremental,
    ingest,
    marts,
    publishing,
    training,
    updates,
    upserts,
    warehouse,
)
from cropclimate.queries.catalog import QUERIES
from cropclimate.sources.web import Service
from cropclimate.streaming import harvest, monitoring, rainfall, responses
from cropclimate.streaming.runner import Pace

JOBS = (
    fetch.fetch_sources,
    fetch.resume_reading_fetch,
    fetch.fetch_workbooks,
    fetch.land_workbook_files,
    ingest.validate_downloads,
    ingest.copy_usable_downloads,
    ingest.load_crop_workbooks,
    ingest.load_weather_stations,
    ingest.load_weather,
    ingest.load_farm_survey,
    warehouse.stage_production,
    warehouse.stage_climate,
    warehouse.full_refresh,
    warehouse.build_from_downloads,
    warehouse.build_from_raw,
    warehouse.check_warehouse,
    updates.update_warehouse,
    publishing.publish_warehouse,
    incremental.refresh_production,
    incremental.refresh_climate,
    upserts.append_new_workbooks,
    upserts.upsert_harvest,
    upserts.upsert_stations,
    upserts.upsert_survey,
    upserts.backfill_readings,
    marts.build_station_directory,
    marts.build_station_history,
    marts.build_daily_rainfall,
    marts.stage_survey,
    marts.build_climate_panel,
    marts.build_reporting_coverage,
    marts.audit_harvest,
    training.forecast_yields,
    training.rate_failure_risk,
    training.complete_survey,
    training.forecast_wet_days,
    training.find_rainfall_regimes,
    training.map_rainfall,
    responses.ingest_readings,
    responses.publish_station_changes,
    harvest.track_national_estimates,
    rainfall.track_state_rainfall,
    rainfall.raise_heavy_rain_alerts,
    monitoring.detect_outages,
    monitoring.monitor_lateness,
    housekeeping.compact_table,
)


def timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def url(text: str) -> str:
    """Validate that the text is an absolute URL and return it."""
    if not urlsplit(text).scheme:
        raise ValueError(text)
    return text


def header(text: str) -> tuple[str, str]:
    """Parse an HTTP header in ``NAME: VALUE`` format."""
    name, value = text.split(":", 1)
    return name, value.strip()


def assignments(text: str) -> dict[str, str]:
    """Parse comma-separated ``NAME=VALUE`` pairs."""
    return dict(entry.split("=", 1) for entry in text.split(","))


def labels(text: str) -> dict[str, str]:
    """Parse catalog labels; the allowed keys are ``automatic``, ``manual`` and ``active``."""
    if assignments(text).keys() - {"automatic", "manual", "active"}:
        raise ValueError(text)
    return assignments(text)


def extent(text: str) -> Extent:
    """Parse a bounding box from four comma-separated coordinates in degrees."""
    return Extent(*map(float, text.split(",")))


_SERVICES = ("weather", "survey", "publisher")
# argparse settings for job parameters that are not plain strings.
_OPTIONS: dict[str, dict[str, Any]] = {
    "strict": {
        "action": "store_true",
        "help": "fail on bad data instead of reporting it",
    },
    "append": {
        "action": "store_true",
        "help": "add to the table instead of replacing it",
    },
    "since": {
        "type": timestamp,
        "help": "ignore downloads fetched before this time (UTC)",
    },
    "loaded_before": {
        "type": timestamp,
        "help": "hold back rows loaded from this time on (UTC)",
    },
    **dict.fromkeys(_SERVICES, {"type": url, "metavar": "URL"}),
    "crop_paths": {"type": assignments, "metavar": "CROP=PATH,..."},
    "labels": {"type": labels, "metavar": "automatic=T,manual=M,active=Ativa"},
    "extent": {"type": extent, "metavar": "SOUTH,WEST,NORTH,EAST"},
}
_NON_CLI_PARAMS = ("spark", "decoder", "pace")


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_job(subparsers: argparse._SubParsersAction, job: Callable) -> None:
    command = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=_get_doc_summary(job),
        description=inspect.getdoc(job),
    )
    command.set_defaults(job=job)
    parameters = inspect.signature(job).parameters
    for name, parameter in parameters.items():
        if name not in _NON_CLI_PARAMS:
            command.add_argument(
                f"--{name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS.get(name, {}),
            )
    if "pace" in parameters:
        command.add_argument("--files-per-batch", type=int)
        command.add_argument(
            "--every-seconds", type=int, help="keep running at this interval"
        )
        command.add_argument(
            "--keep-versions", type=int, help="remove this run's older data"
        )
    if parameters.keys() & _SERVICES:
        command.add_argument(
            "--max-concurrency", type=int, default=Service.max_concurrency
        )
        command.add_argument(
            "--timeout-seconds", type=float, default=Service.timeout_seconds
        )
        command.add_argument("--header", type=header, action="append", default=[])


def _build_job_arguments(options: dict[str, Any]) -> dict[str, Any]:
    """Group streaming and service options into ``Pace`` and ``Service`` arguments."""
    if "every_seconds" in options:
        options["pace"] = Pace(*(options.pop(field.name) for field in fields(Pace)))
    if "header" in options:
        limits = {
            name: options.pop(name) for name in ("max_concurrency", "timeout_seconds")
        }
        headers = dict(options.pop("header"))
        for name in options.keys() & _SERVICES:
            options[name] = Service(options[name], headers=headers, **limits)
    return options


def _run_query(
    spark: SparkSession, name: str, data_dir: str, out: str | None
) -> DataFrame:
    result_df = QUERIES[name](spark, data_dir)
    if not out:
        return result_df
    result_df.write.parquet(out)
    return spark.read.parquet(out)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cropclimate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    query = subparsers.add_parser(
        "query",
        help="Run a ready-made query.",
        epilog="\n".join(
            f"{name}: {_get_doc_summary(function)}"
            for name, function in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.set_defaults(job=_run_query)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--data-dir", required=True)
    query.add_argument(
        "--out", help="store the whole result as plain Parquet in this new folder"
    )
    for job in JOBS:
        _add_job(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its result, and return the exit status."""
    arguments = _build_job_arguments(vars(_parser().parse_args(argv)))
    job = arguments.pop("job")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger = logging.getLogger("cropclimate")
    logger.setLevel(logging.INFO)
    # Spark's default timestamp encoding has no statistics, preventing file pruning on loaded_at.
    builder = SparkSession.builder.config(
        "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )
    try:
        job(builder.appName("cropclimate").getOrCreate(), **arguments).show(
            truncate=False
        )
    except CropClimateError as error:
        logger.error("%s", error)
        return 1
    return 0
