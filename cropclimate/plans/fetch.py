"""Fetch jobs that send the requests in request tables and land the raw responses.

Landing tables are append-only Parquet directories, so they can be used as streaming sources.
Failed requests are also landed, and remain pending so that the next run retries them.
"""

import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from cropclimate import schemas
from cropclimate.operators import downloads, feeds
from cropclimate.operators.common import union_by_name
from cropclimate.plans.ingest import WORKBOOKS
from cropclimate.plans.steps import publish_report, run_concurrently
from cropclimate.sources import requests as request_tables
from cropclimate.sources.folders import TableCatalog
from cropclimate.sources.requests import HISTORY_END, HISTORY_START
from cropclimate.sources.scratch import materialize, create_scratch_dir
from cropclimate.sources.tables import Table
from cropclimate.sources.web import Service, send
from cropclimate.sources.workbooks import (
    Decoder,
    decode_spreadsheet,
    decode_workbooks,
    scan_workbooks,
)

REQUESTS_PER_WAVE = 10_000


def _read_landed(
    landing: TableCatalog, name: str, since: datetime | None = None
) -> DataFrame:
    """Read downloads fetched at or after ``since``; the result is empty if the table is missing."""
    if not landing.has(name):
        return landing.spark.createDataFrame([], schemas.get_schema_ddl(name)).limit(0)
    df = landing.read(name)
    return df if since is None else df.filter(col("fetched_at") >= since)


def _append_to_landing(landing: TableCatalog, name: str, df: DataFrame) -> None:
    df.select(*schemas.TABLES[name]).write.parquet(
        f"{landing.path}/{name}", mode="append"
    )


def _pending_requests(
    progress: DataFrame, feed: feeds.Feed, *extra_cols: Column
) -> DataFrame:
    return progress.filter("progress != 'done'").select(
        *feed.request_key, "request_path", *extra_cols
    )


def _send_and_land(
    landing: TableCatalog, feed: feeds.Feed, requests: DataFrame, service: Service
) -> None:
    """Send and land materialized requests in batches, so a failure loses at most one batch."""
    spark, name = landing.spark, feed.landing_table
    num_batches = math.ceil(requests.count() / REQUESTS_PER_WAVE)
    if not num_batches:
        return
    last_id = _read_landed(landing, name).agg(F.max("response_id")).first()[0] or 0
    batch_partition = pmod(xxhash64("request_path"), num_batches)
    queue = Table(spark, create_scratch_dir(spark, "requests"), batch_partition)
    queue.replace(
        requests.withColumn("response_id", monotonically_increasing_id() + last_id + 1)
    )
    body = make_valid_utf8(col("content").cast("string"))
    for batch_id in range(num_batches):
        _append_to_landing(
            landing,
            name,
            send(queue.read({str(batch_id)}), service).withColumn("body", body),
        )


def fetch_feed(
    landing: TableCatalog,
    feed: feeds.Feed,
    requests: DataFrame,
    service: Service,
    since: datetime | None = None,
) -> DataFrame:
    """Send requests that have no valid response, and return the progress of all requests.

    Responses fetched before ``since`` are ignored; set it to force a refetch of a source.
    Each request is sent with a 1-based ``attempt`` number.
    """

    def get_progress() -> DataFrame:
        return feeds.request_progress(
            requests, _read_landed(landing, feed.landing_table, since), feed
        )

    attempt = expr("attempts + 1 AS attempt")
    _send_and_land(
        landing,
        feed,
        materialize(_pending_requests(get_progress(), feed, attempt)),
        service,
    )
    return (
        get_progress().select(lit(feed.name).alias("feed"), "*").drop(*feed.request_key)
    )


def fetch_sources(
    spark: SparkSession,
    landing_dir: str,
    weather: Service,
    survey: Service,
    raw_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Fetch the catalogs, every station's history and the farm survey; return the progress.

    Histories are requested for stations in the landed catalogs and, if ``raw_dir`` is given, for
    those in the raw station table as well.
    """
    landing = TableCatalog(spark, landing_dir)

    def fetch_weather() -> DataFrame:
        catalog_requests = request_tables.build_catalog_requests(spark)
        catalog_progress = fetch_feed(
            landing, feeds.STATIONS, catalog_requests, weather, since
        )
        responses = _read_landed(landing, "station_responses")
        validation_df = feeds.judge_responses(
            responses, feeds.STATIONS, feeds.EMPTY_STRUCT
        )
        stations = feeds.current_rows(responses, validation_df, feeds.STATIONS).select(
            "cd_estacao"
        )
        if raw_dir is not None:
            existing_stations = TableCatalog(spark, raw_dir).read("raw_weather_station")
            stations = stations.union(existing_stations.select("cd_estacao"))
        history_requests = materialize(request_tables.build_history_requests(stations))
        return catalog_progress.union(
            fetch_feed(landing, feeds.READINGS, history_requests, weather, since)
        )

    def fetch_survey() -> DataFrame:
        return fetch_feed(
            landing,
            feeds.SURVEY,
            request_tables.build_survey_requests(spark),
            survey,
            since,
        )

    progress = union_by_name(run_concurrently(spark, fetch_weather, fetch_survey))
    return publish_report(landing, "fetch_progress", progress)


def resume_reading_fetch(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    target_dir: str,
    weather: Service | None = None,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
) -> DataFrame:
    """Find the station history requests left pending by an interrupted fetch.

    Pending requests are written to ``reading_requests``, and sent if ``weather`` is given. Returns
    every station's progress from before any requests were sent.
    """
    landing = TableCatalog(spark, landing_dir)
    target = TableCatalog(spark, target_dir)
    feed = feeds.READINGS
    stations = TableCatalog(spark, raw_dir).read("raw_weather_station")
    responses = feeds.filter_by_period(
        _read_landed(landing, feed.landing_table), start, end
    )
    requests = request_tables.build_history_requests(stations, start, end)
    progress = publish_report(
        target, "reading_progress", feeds.request_progress(requests, responses, feed)
    )
    pending_df = target.table("reading_requests").replace(
        _pending_requests(progress, feed)
    )
    if weather is not None:
        _send_and_land(landing, feed, pending_df, weather)
    return progress.drop("data_inicio", "data_fim")


def fetch_workbooks(
    spark: SparkSession,
    landing_dir: str,
    publisher: Service,
    crop_paths: Mapping[str, str],
    since: datetime | None = None,
    decoder: Decoder = decode_spreadsheet,
) -> DataFrame:
    """Download and decode the workbook for each crop that does not yet have a valid one.

    ``crop_paths`` maps crops to file paths on the publisher's service. Returns all validation
    results.
    """
    landing = TableCatalog(spark, landing_dir)

    def validate_landed() -> DataFrame:
        return downloads.judge_workbooks(_read_landed(landing, WORKBOOKS, since))

    requests = spark.createDataFrame(
        list(crop_paths.items()), "produto string, request_path string"
    )
    responses = send(
        requests.join(downloads.filter_valid(validate_landed()), "produto", "anti"),
        publisher,
    )
    with_id_df = responses.withColumn(
        "workbook_id", xxhash64("produto", "request_path", "fetched_at")
    )
    _append_to_landing(landing, WORKBOOKS, decode_workbooks(with_id_df, decoder))
    return downloads.workbook_verdicts(validate_landed())


def land_workbook_files(
    spark: SparkSession,
    files_dir: str,
    landing_dir: str,
    decoder: Decoder = decode_spreadsheet,
) -> DataFrame:
    """Append new or changed spreadsheet files, each named after its crop, to the landing table.

    Returns the validation results for all landed workbooks.
    """
    landing = TableCatalog(spark, landing_dir)
    scanned_df = scan_workbooks(spark, files_dir, decoder=decoder)
    _append_to_landing(
        landing,
        WORKBOOKS,
        scanned_df.join(_read_landed(landing, WORKBOOKS), "workbook_id", "anti"),
    )
    validation_df = downloads.judge_workbooks(landing.read(WORKBOOKS))
    return downloads.workbook_verdicts(validation_df)
