"""Incremental refreshes that read only the raw files added since the previous run.

:mod:`cropclimate.sources.progress` detects new files regardless of their rows' load times. Each
table commits its last applied run ID in the same version as its data. Steps skip tables that have
already applied the run, so reruns and restarts are idempotent.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, zeroifnull

from cropclimate.functions.seasons import decade
from cropclimate.operators import gold as star
from cropclimate.operators import staging as stage
from cropclimate.plans.steps import run_concurrently
from cropclimate.plans.warehouse import (
    DIMENSIONS,
    Labels,
    build_dimensions,
    read_staging_input,
)
from cropclimate.sources.folders import TableCatalog
from cropclimate.sources.progress import (
    RUN_ID,
    SOURCE_PARTITION,
    read_incremental_batch,
)
from cropclimate.sources.scratch import prevent_large_broadcast, materialize

_AFTER_RUN = "after_run"


class _ProductionTables:
    """The production staging and fact tables.

    Both are partitioned by decade because increments mostly affect recent seasons.
    """

    def __init__(self, spark: SparkSession, staging_dir: str, gold_dir: str):
        self.spark = spark
        self.staging = TableCatalog(spark, staging_dir)
        self.gold = TableCatalog(spark, gold_dir)
        decade_partition = zeroifnull(decade(col("year")))
        self.production = self.staging.table("stg_production", decade_partition)
        self.fact = self.gold.table("fct_annual_production", decade_partition)
        self.increment = self.staging.table("production_increment")
        self.rejects = self.staging.table("production_increment_rejects")
        self.quarantine = self.staging.quarantine("raw_crop_harvest")
        self.ledger = self.staging.table("read_files/raw_crop_harvest")

    def last_run(self) -> int | None:
        """Return the fact table's last run ID, or None if the tables weren't built incrementally."""
        staging_run_id = self.production.mark(RUN_ID)
        fact_run_id = self.fact.mark(RUN_ID)
        is_partially_applied = (
            self.increment.mark(_AFTER_RUN),
            self.increment.mark(RUN_ID),
        ) == (fact_run_id, staging_run_id)
        return (
            fact_run_id
            if staging_run_id == fact_run_id or is_partially_applied
            else None
        )

    def take_in(self, harvest: DataFrame, loaded_before: datetime | None) -> None:
        """Ingest unprocessed rows, persisting the increment first so a failed run can resume."""
        last_run_id = self.last_run()
        batch = read_incremental_batch(harvest, self.ledger, last_run_id, loaded_before)
        if batch is None:
            return
        if batch.stale_partitions:
            last_run_id = None
            batch = read_incremental_batch(harvest, self.ledger, None, loaded_before)
        batch_df = batch.rows.drop(SOURCE_PARTITION)
        if last_run_id is None:
            self._build(batch_df, batch.run)
        else:
            self.rejects.replace(stage.rejected_harvest(batch_df))
            self.increment.replace(
                stage.stg_production(batch_df),
                {_AFTER_RUN: last_run_id, RUN_ID: batch.run},
            )
            self.finish_increment()

    def _build(self, harvest: DataFrame, run_id: int) -> None:
        commit_metadata = {RUN_ID: run_id}
        production = self.production.replace(
            stage.stg_production(harvest), commit_metadata
        )
        self.quarantine.replace(stage.rejected_harvest(harvest), commit_metadata)
        dimensions = build_dimensions(self.spark, self.staging.path, self.gold.path)
        fact = star.fct_annual_production(production, *dimensions)
        audit_cols = {
            "refresh_action": lit("inserted"),
            RUN_ID: lit(run_id).cast("bigint"),
        }
        self.fact.replace(fact.withColumns(audit_cols), marks=commit_metadata)

    def finish_increment(self) -> None:
        """Apply the persisted increment to each table that lacks it, updating the fact table last."""
        base_run_id = self.increment.mark(_AFTER_RUN)
        run_id = self.increment.mark(RUN_ID)
        if base_run_id is None or base_run_id != self.last_run():
            return
        increment = self.increment.read()

        def merge_into_staging() -> None:
            if self.production.mark(RUN_ID) == base_run_id:
                self.production.merge(
                    increment, stage.total_production, {RUN_ID: run_id}
                )

        def merge_into_dimension(name: str) -> None:
            self.gold.table(name).merge(
                DIMENSIONS[name](increment), lambda df: df.distinct()
            )

        def append_to_quarantine() -> None:
            if self.quarantine.mark(RUN_ID) == base_run_id:
                self.quarantine.append(self.rejects.read(), {RUN_ID: run_id})

        dimension_tasks = (partial(merge_into_dimension, name) for name in DIMENSIONS)
        run_concurrently(
            self.spark, merge_into_staging, append_to_quarantine, *dimension_tasks
        )
        existing_df = self.fact.read(self.fact.partitions_of(increment))
        dimensions = map(self.gold.read, DIMENSIONS)
        changed_df = star.changed_facts(
            self.production.read(), increment, existing_df, *dimensions
        )
        changed_df = materialize(
            changed_df.withColumn(RUN_ID, lit(run_id).cast("bigint"))
        )
        changed_keys = prevent_large_broadcast(changed_df.select(*star.FACT_KEY))
        self.fact.replace_keys(changed_keys, changed_df, {RUN_ID: run_id})


def refresh_production(
    spark: SparkSession,
    raw_dir: str,
    staging_dir: str,
    gold_dir: str,
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Incrementally refresh the production staging, dimension and fact tables; return the facts.

    ``refresh_action`` records this run's effect on each row: 'inserted', 'updated', 'shifted' (its
    comparison year changed) or 'untouched'. All tables are rebuilt on the initial run, and on the
    first run after a full refresh or after raw rows were replaced. ``loaded_before`` defers newer
    rows to a later run.
    """
    harvest = read_staging_input(TableCatalog(spark, raw_dir), "raw_crop_harvest")
    tables = _ProductionTables(spark, staging_dir, gold_dir)
    previous_run_id = tables.last_run()
    tables.finish_increment()
    tables.take_in(harvest, loaded_before)
    fact = tables.fact.read()
    if previous_run_id is not None:
        action = f"if({RUN_ID} > {previous_run_id}, refresh_action, 'untouched')"
        fact = fact.withColumn("refresh_action", expr(action))
    return fact.drop(RUN_ID)


def _refresh_rain_totals(
    readings: DataFrame, staging: TableCatalog, loaded_before: datetime | None
) -> DataFrame:
    """Refresh and return rainfall totals by station, year and raw table partition."""
    totals_table = staging.table("station_year_totals")
    file_log = staging.table("read_files/raw_weather_measurement")
    last_run_id = totals_table.mark(RUN_ID)
    if batch := read_incremental_batch(readings, file_log, last_run_id, loaded_before):
        partial_totals = stage.station_year_totals(batch.rows, SOURCE_PARTITION)
        if last_run_id is not None:
            is_stale = col(SOURCE_PARTITION).isin(batch.stale_partitions)
            partial_totals = partial_totals.unionByName(
                totals_table.read().filter(~is_stale)
            )
        totals_table.replace(
            stage.merge_rain_totals(partial_totals, SOURCE_PARTITION),
            {RUN_ID: batch.run},
        )
    return totals_table.read()


def refresh_climate(
    spark: SparkSession,
    raw_dir: str,
    staging_dir: str,
    loaded_before: datetime | None = None,
    labels: Labels = None,
) -> DataFrame:
    """Incrementally refresh and return ``stg_climate_by_state``.

    Rainfall totals are stored by station and year, even for stations missing from the catalog, so
    a late-arriving station picks up its historical readings without a rescan. After a backfill,
    only the rewritten months are reprocessed. The ``previous_`` columns hold each row's values
    before this run, and are null for new rows.
    """
    raw = TableCatalog(spark, raw_dir)
    staging = TableCatalog(spark, staging_dir)
    stations = read_staging_input(raw, "raw_weather_station")
    if loaded_before is not None:
        stations = stations.filter(col("loaded_at") < loaded_before)
    readings = read_staging_input(raw, "raw_weather_measurement")
    totals = _refresh_rain_totals(readings, staging, loaded_before)
    table = staging.table("stg_climate_by_state")
    climate = stage.climate_from_totals(stations, totals, **(labels or {}))
    existing_df = table.read() if table.exists() else climate.limit(0)
    table.replace(climate)
    previous_values = existing_df.selectExpr(
        *stage.CLIMATE_KEY,
        "station_count AS previous_station_count",
        "avg_precip_mm AS previous_avg_precip_mm",
    )
    return table.read().join(previous_values, list(stage.CLIMATE_KEY), "left")
