"""Ingestion jobs that load landed downloads into the four raw tables.

Every load quarantines invalid downloads together with their validation result. With ``strict``, it
instead fails on the first invalid download, before writing anything. Downloads that yield no rows
are treated as a source outage, so they never overwrite an existing table with an empty one.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cropclimate.errors import EmptyCatalogError
from cropclimate.operators import downloads, feeds, merges, sheets
from cropclimate.operators.common import union_by_name
from cropclimate.plans.steps import (
    logger,
    meanwhile,
    publish_report,
    quarantining,
    fail_on_rejected,
    run_concurrently,
)
from cropclimate.sources.folders import TableCatalog, repartition_downloads
from cropclimate.sources.requests import (
    HISTORY_END,
    HISTORY_START,
    build_history_requests,
)
from cropclimate.sources.scratch import materialize
from cropclimate.sources.tables import Table

WORKBOOKS = "crop_workbooks"
HARVEST = "raw_crop_harvest"


def _row_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per value of ``column``, plus a null-keyed total row that is present even if 0."""
    count = F.count("*").alias("row_count")
    total = df.agg(lit(None).cast("string").alias(column), count)
    return total.union(df.groupBy(column).agg(count))


def current_workbook_rows(
    validated: DataFrame, workbooks: DataFrame | None = None
) -> DataFrame:
    """Return the raw harvest rows from the latest valid workbook for each crop.

    If given, ``workbooks`` supplies the sheets: the same rows, repartitioned for more parallelism.
    """
    latest_ids = downloads.latest_download_ids(validated, ["produto"], "workbook_id")
    workbooks = validated if workbooks is None else workbooks
    return sheets.harvest_rows(workbooks.join(latest_ids, "workbook_id", "semi"))


def judge_feed(landing: TableCatalog, feed: feeds.Feed) -> DataFrame:
    """Validate a feed's responses and materialize the results; only rejects retain their body."""
    responses = landing.read_downloads(feed.landing_table)
    return materialize(
        feeds.judge_responses(responses, feed, feeds.EMPTY_STRUCT).drop("records")
    )


def current_feed_rows(
    landing: TableCatalog, validated: DataFrame, feed: feeds.Feed
) -> DataFrame:
    """Return the raw rows from each request's latest valid response in ``validated``."""
    return feeds.current_rows(
        landing.read_downloads(feed.landing_table), validated, feed
    )


def _replace_unless_empty(
    raw: TableCatalog, name: str, df: DataFrame, description: str
) -> None:
    if not raw.table(name).replace_unless_empty(df):
        logger.warning("no %s in the downloads: %s stays as it is", description, name)
        if not raw.has(name):
            raw.table(name).replace(df.limit(0))


def prepare_harvest_table(raw: TableCatalog, target: TableCatalog) -> Table:
    """Return the target harvest table with ``workbook_id``, seeding it from ``raw`` if missing."""
    table = target.table(HARVEST)
    existing = table.read() if table.exists() else raw.read(HARVEST)
    if not table.exists() or "workbook_id" not in existing.columns:
        table.replace(merges.with_download_id(existing, "workbook_id"))
    return table


def validate_downloads(
    spark: SparkSession, landing_dir: str, raw_dir: str
) -> DataFrame:
    """Validate every download from all four feeds, then write and return the results."""
    landing = TableCatalog(spark, landing_dir)
    raw = TableCatalog(spark, raw_dir)

    def validate_workbooks() -> DataFrame:
        validated = downloads.judge_workbooks(landing.read(WORKBOOKS))
        raw.quarantine(WORKBOOKS).replace(downloads.rejected(validated))
        return downloads.workbook_verdicts(validated)

    def validate_responses(feed: feeds.Feed) -> DataFrame:
        validated = judge_feed(landing, feed)
        raw.quarantine(feed.landing_table).replace(feeds.rejected_responses(validated))
        return feeds.response_verdicts(validated, feed)

    steps = [
        validate_workbooks,
        *(partial(validate_responses, feed) for feed in feeds.FEEDS),
    ]
    results = raw.table("download_verdicts").replace(
        union_by_name(run_concurrently(spark, *steps))
    )
    counts = results.groupBy("feed", "verdict").agg(F.count("*").alias("downloads"))
    publish_report(raw, "download_verdicts", counts)
    return results


def _validate_feeds(landing: TableCatalog) -> list[DataFrame]:
    return run_concurrently(
        landing.spark, *(partial(judge_feed, landing, f) for f in feeds.FEEDS)
    )


def download_faults(landing: TableCatalog) -> DataFrame:
    """Return ``(feed, download_id, reason)`` for rejected downloads or an empty station catalog."""
    validated_feeds = _validate_feeds(landing)
    results = [
        downloads.workbook_verdicts(downloads.judge_workbooks(landing.read(WORKBOOKS))),
        *map(feeds.response_verdicts, validated_feeds, feeds.FEEDS),
    ]
    stations = current_feed_rows(
        landing, validated_feeds[feeds.FEEDS.index(feeds.STATIONS)], feeds.STATIONS
    )
    empty_catalog = stations.groupBy().count().filter("count = 0")
    return (
        downloads.rejected(union_by_name(results))
        .selectExpr("feed", "download_id", "verdict AS reason")
        .union(empty_catalog.selectExpr("'station'", "NULL", "'empty_catalog'"))
    )


def copy_usable_downloads(
    spark: SparkSession, landing_dir: str, target_dir: str
) -> DataFrame:
    """Copy the valid downloads to a new landing directory and return row counts per table.

    This lets a strict build proceed once its failures have been reviewed. The source is unchanged.
    """
    landing = TableCatalog(spark, landing_dir)
    target = TableCatalog(spark, target_dir)
    workbooks = downloads.filter_valid(
        downloads.judge_workbooks(landing.read(WORKBOOKS))
    )
    valid_by_table = {WORKBOOKS: workbooks.drop("verdict")}
    for feed, validated in zip(feeds.FEEDS, _validate_feeds(landing)):
        responses = landing.read(feed.landing_table)
        valid_by_table[feed.landing_table] = responses.join(
            downloads.filter_valid(validated), "response_id", "semi"
        )

    def copy_table(name: str) -> DataFrame:
        copied = target.table(name).replace(valid_by_table[name])
        return copied.agg(
            lit(name).alias("table_name"), F.count("*").alias("row_count")
        )

    return union_by_name(
        run_concurrently(spark, *(partial(copy_table, name) for name in valid_by_table))
    )


def load_crop_workbooks(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    append: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Load each crop's latest valid workbook into the raw harvest table and return the table.

    The table is overwritten unless ``append`` is set. Appending the same workbooks twice creates
    duplicates; :func:`cropclimate.plans.upserts.append_new_workbooks` loads each exactly once.
    """
    raw = TableCatalog(spark, raw_dir)
    workbooks = TableCatalog(spark, landing_dir).read(WORKBOOKS)
    validated = downloads.judge_workbooks(workbooks)
    with quarantining(raw, WORKBOOKS, downloads.rejected(validated), strict):
        incoming = current_workbook_rows(validated, repartition_downloads(workbooks))
        if append and raw.has(HARVEST):
            prepare_harvest_table(raw, raw).append(incoming)
        else:
            _replace_unless_empty(raw, HARVEST, incoming, "harvest figures")
    harvest = raw.read(HARVEST)
    publish_report(raw, HARVEST, _row_counts(harvest, "produto"))
    return harvest


def load_weather_stations(
    spark: SparkSession, landing_dir: str, raw_dir: str, strict: bool = False
) -> DataFrame:
    """Overwrite the raw station table with the latest valid catalog pages and return it.

    An empty catalog is treated as a source outage: the job fails and leaves the table unchanged.
    """
    landing = TableCatalog(spark, landing_dir)
    raw = TableCatalog(spark, raw_dir)
    feed = feeds.STATIONS
    validated = judge_feed(landing, feed)
    with quarantining(
        raw, feed.landing_table, feeds.rejected_responses(validated), strict
    ):
        stations = current_feed_rows(landing, validated, feed)
        if not raw.table(feed.raw_table).replace_unless_empty(stations):
            raise EmptyCatalogError(
                f"no usable response in {landing.path} lists a station"
            )
    return raw.read(feed.raw_table)


def load_weather(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
    strict: bool = False,
) -> DataFrame:
    """Load the station catalog and each listed station's history, and return the readings table.

    Stations without a valid response are reported in ``stations_without_history``. If there
    are no readings at all, the job logs a warning and keeps the existing readings.
    """
    landing = TableCatalog(spark, landing_dir)
    raw = TableCatalog(spark, raw_dir)
    feed = feeds.READINGS
    with meanwhile(spark, lambda: judge_feed(landing, feed)) as (validation_future,):
        if strict:
            fail_on_rejected(
                feed.landing_table, feeds.rejected_responses(validation_future.result())
            )
        stations = load_weather_stations(spark, landing_dir, raw_dir, strict)
    validated = validation_future.result()
    requests = build_history_requests(stations, start, end)
    join_keys = list(feed.request_key)
    responses = feeds.filter_by_period(
        landing.read_downloads(feed.landing_table), start, end
    )
    readings = feeds.current_rows(
        responses, validated.join(requests, join_keys, "semi"), feed
    )
    unmatched_requests = requests.join(
        downloads.filter_valid(validated).select(*join_keys).distinct(),
        join_keys,
        "anti",
    )
    with quarantining(raw, feed.landing_table, feeds.rejected_responses(validated)):
        run_concurrently(
            spark,
            lambda: _replace_unless_empty(raw, feed.raw_table, readings, "readings"),
            lambda: publish_report(raw, "stations_without_history", unmatched_requests),
        )
    return raw.read(feed.raw_table)


def load_farm_survey(
    spark: SparkSession, landing_dir: str, raw_dir: str, strict: bool = False
) -> DataFrame:
    """Overwrite the raw farm survey table with the latest valid pages and return it."""
    landing = TableCatalog(spark, landing_dir)
    raw = TableCatalog(spark, raw_dir)
    feed = feeds.SURVEY
    validated = judge_feed(landing, feed)
    incoming = current_feed_rows(landing, validated, feed)
    with quarantining(
        raw, feed.landing_table, feeds.rejected_responses(validated), strict
    ):
        _replace_unless_empty(raw, feed.raw_table, incoming, "farm figures")
    survey = raw.read(feed.raw_table)
    publish_report(raw, feed.raw_table, _row_counts(survey, "tabela"))
    return survey
