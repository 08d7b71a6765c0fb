"""Idempotent incremental loads that append to or upsert into existing tables.

Each job maintains its table under ``target_dir``, which may be the raw layer itself. The first run
seeds that table from the raw table in ``raw_dir``, which is not read again afterwards. Workbooks,
catalogs and survey releases restate nearly every row, so those merges rewrite the entire table.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from cropclimate.functions.dates import leading_date, month_key
from cropclimate.operators import downloads, feeds, merges, sheets
from cropclimate.plans.ingest import (
    WORKBOOKS,
    prepare_harvest_table,
    current_feed_rows,
    current_workbook_rows,
    judge_feed,
)
from cropclimate.plans.steps import quarantining, run_concurrently
from cropclimate.sources.folders import TableCatalog
from cropclimate.sources.scratch import is_broadcastable, materialize
from cropclimate.sources.tables import Partitions, Table

_LOAD = "load"
_RELEASE = "release"


@dataclass(frozen=True)
class _KeyedTable:
    """A table holding the current row for each key of an append-only raw table."""

    name: str
    raw_name: str
    key: tuple[str, ...]
    from_raw: Callable[[DataFrame], DataFrame]

    def current_rows(self, raw: TableCatalog, target: TableCatalog) -> DataFrame:
        """Read the table. The first run seeds it from ``raw`` and quarantines null-key rows."""
        table = target.table(self.name)
        if table.exists():
            return table.read()
        raw_df = raw.read(self.raw_name)
        target.quarantine(f"stored_{self.raw_name}").replace(
            merges.null_key_rows(raw_df, self.key)
        )
        return table.replace(self.from_raw(raw_df))


_HARVEST = _KeyedTable(
    "current_harvest", "raw_crop_harvest", merges.HARVEST_KEY, merges.current_harvest
)
_STATIONS = _KeyedTable(
    "current_stations",
    "raw_weather_station",
    merges.STATION_KEY,
    merges.newest_listings,
)
_SURVEY = _KeyedTable(
    "current_survey", "raw_ibge_pam", merges.SURVEY_KEY, merges.current_survey
)


def _incoming_rows(
    landing: TableCatalog, target: TableCatalog, feed: feeds.Feed
) -> DataFrame:
    validated = judge_feed(landing, feed)
    with quarantining(target, feed.landing_table, feeds.rejected_responses(validated)):
        return materialize(current_feed_rows(landing, validated, feed))


def _append_new_workbooks(workbooks: DataFrame, table: Table, load_log: Table) -> None:
    """Append the workbooks that are not yet in the load log, then record them in it.

    If the two load numbers differ, the log may lag behind the table, so workbooks are also
    deduplicated against the table's own ``workbook_id`` column.
    """
    if load_log.exists():
        workbooks = workbooks.join(load_log.read(), "workbook_id", "anti")
    last_load = table.mark(_LOAD) or 0
    new_workbooks = workbooks
    if last_load != load_log.mark(_LOAD):
        loaded_ids = table.read().select("workbook_id").distinct()
        new_workbooks = workbooks.join(loaded_ids, "workbook_id", "anti")
    table.append(sheets.harvest_rows(new_workbooks), {_LOAD: last_load + 1})
    load_log.append(
        workbooks.select("workbook_id", "produto", "fetched_at"), {_LOAD: last_load + 1}
    )


def append_new_workbooks(
    spark: SparkSession, landing_dir: str, raw_dir: str, target_dir: str
) -> DataFrame:
    """Append the rows of every valid workbook exactly once and return the harvest table.

    Processed workbooks are tracked in the ``loaded_workbooks`` table.
    """
    target = TableCatalog(spark, target_dir)
    validated = downloads.judge_workbooks(
        TableCatalog(spark, landing_dir).read_downloads(WORKBOOKS)
    )
    with quarantining(target, WORKBOOKS, downloads.rejected(validated)):
        table = prepare_harvest_table(TableCatalog(spark, raw_dir), target)
        _append_new_workbooks(
            downloads.filter_valid(validated), table, target.table("loaded_workbooks")
        )
    return table.read()


def upsert_harvest(
    spark: SparkSession, landing_dir: str, raw_dir: str, target_dir: str
) -> DataFrame:
    """Upsert each crop's latest workbook into ``current_harvest``, keeping one row per key."""
    target = TableCatalog(spark, target_dir)
    validated = downloads.judge_workbooks(
        TableCatalog(spark, landing_dir).read(WORKBOOKS)
    )
    with quarantining(target, WORKBOOKS, downloads.rejected(validated)):
        current = _HARVEST.current_rows(TableCatalog(spark, raw_dir), target)
        merged = merges.merge_harvest(current, current_workbook_rows(validated))
        return target.table(_HARVEST.name).replace(merged)


def upsert_stations(
    spark: SparkSession, landing_dir: str, raw_dir: str, target_dir: str
) -> DataFrame:
    """Upsert the latest catalog into ``current_stations`` with each station's change status."""
    target = TableCatalog(spark, target_dir)
    current, incoming = run_concurrently(
        spark,
        lambda: _STATIONS.current_rows(TableCatalog(spark, raw_dir), target),
        lambda: _incoming_rows(
            TableCatalog(spark, landing_dir), target, feeds.STATIONS
        ),
    )
    with quarantining(
        target, "incoming_stations", merges.null_key_rows(incoming, _STATIONS.key)
    ):
        return target.table(_STATIONS.name).replace(
            merges.merge_stations(current, incoming)
        )


def backfill_readings(
    spark: SparkSession, landing_dir: str, raw_dir: str, target_dir: str
) -> DataFrame:
    """Merge refetched histories into the readings table, replacing entire station-days.

    The table is partitioned by month. Only partitions present in the responses are read, only
    changed ones are rewritten, and all changes are committed as one version. A table written by
    another load is partitioned and given a ``response_id`` column in the same write.
    """
    target = TableCatalog(spark, target_dir)
    feed = feeds.READINGS
    table = target.table(feed.raw_table, month_key(leading_date("measurement_date")))

    def read_existing(partitions: Partitions = None) -> DataFrame:
        raw = TableCatalog(spark, raw_dir)
        df = table.read(partitions) if table.exists() else raw.read(feed.raw_table)
        return merges.with_download_id(df, "response_id")

    def initialize_table() -> None:
        if not table.exists():
            table.replace(read_existing())

    def parse_responses() -> DataFrame:
        responses = TableCatalog(spark, landing_dir).read_downloads(feed.landing_table)
        validated = materialize(feeds.judge_responses(responses, feed))
        with quarantining(
            target, feed.landing_table, feeds.rejected_responses(validated)
        ):
            return materialize(feeds.to_raw_rows(validated, feed))

    _, incoming = run_concurrently(spark, initialize_table, parse_responses)
    null_key_readings = merges.null_key_rows(incoming, merges.STATION_DAY)
    with quarantining(target, "incoming_readings", null_key_readings):
        existing = read_existing(
            table.partitions_of(incoming.select("measurement_date").distinct())
        )
        load_delays = materialize(merges.min_load_delays(incoming))
        if is_broadcastable(load_delays):
            existing = merges.filter_conflict_candidates(
                existing, broadcast(load_delays)
            )
        updates = materialize(merges.superseding_readings(existing, incoming))
        if not updates.isEmpty():
            table.replace_keys(updates.select(*merges.STATION_DAY), updates)
        elif "response_id" not in table.read().columns:
            table.replace(read_existing())
    return table.read()


def upsert_survey(
    spark: SparkSession, landing_dir: str, raw_dir: str, target_dir: str
) -> DataFrame:
    """Upsert a farm survey release into ``current_survey`` and return the changes.

    The ``survey_changes`` change log has one partition per merge. It is written before the survey
    table, so a run that fails between the two writes is retried under the same release number
    without losing or duplicating entries.
    """
    target = TableCatalog(spark, target_dir)
    current, incoming = run_concurrently(
        spark,
        lambda: _SURVEY.current_rows(TableCatalog(spark, raw_dir), target),
        lambda: _incoming_rows(TableCatalog(spark, landing_dir), target, feeds.SURVEY),
    )
    table = target.table(_SURVEY.name)
    change_log = target.table("survey_changes", col(_RELEASE))
    release_number = (table.mark(_RELEASE) or 0) + 1
    with quarantining(
        target, "incoming_survey", merges.null_key_rows(incoming, _SURVEY.key)
    ):
        merged = materialize(merges.merge_survey(current, incoming))
    changes = merges.survey_changes(merged).withColumn(_RELEASE, lit(release_number))
    change_log.replace_partitions({str(release_number)}, changes)
    table.replace(merged.select(*current.columns), marks={_RELEASE: release_number})
    return change_log.read({str(release_number)}).drop(_RELEASE)
