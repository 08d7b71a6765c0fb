"""Routine update of an existing warehouse from newly landed downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cropclimate.errors import EmptyCatalogError
from cropclimate.plans import ingest, upserts, warehouse
from cropclimate.plans.steps import logger, publish_report, run_concurrently
from cropclimate.sources.folders import TableCatalog

_KEY = ("fact_name", "year", "state_code", "crop_name")
_MEASURES = ("production_ton", "yoy_change", "station_count", "avg_precip_mm")


def _snapshot_facts(gold: TableCatalog, is_after: bool) -> DataFrame:
    """Return a snapshot of both fact tables that is unaffected by later writes."""
    production, climate = (
        gold.read(f"fct_annual_{name}").withColumn("fact_name", lit(name))
        for name in ("production", "climate")
    )
    facts = production.unionByName(climate, allowMissingColumns=True)
    return facts.select(*_KEY, *_MEASURES, lit(is_after).alias("is_after"))


def _compare_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    presence_sql = """CASE WHEN bool_and(is_after) THEN 'added' WHEN bool_or(is_after) THEN 'kept'
        ELSE 'removed' END AS presence"""
    measure_aggs = [
        expr(f"max({measure}) FILTER (WHERE {condition}) AS {prefix}{measure}")
        for measure in _MEASURES
        for prefix, condition in (("old_", "NOT is_after"), ("", "is_after"))
    ]
    return before.union(after).groupBy(*_KEY).agg(expr(presence_sql), *measure_aggs)


def update_warehouse(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    labels: warehouse.Labels = None,
) -> DataFrame:
    """Apply landed downloads to the raw tables, rebuild, and return a diff of the fact tables.

    Each workbook is appended once, a non-empty catalog overwrites the stations, and refetched
    readings replace their station-days. Every step is idempotent, so a failed job can simply be
    rerun; the diff is always against the facts as they were at the start of the current run.
    """
    raw_dir, staging_dir, gold_dir = warehouse.layer_dirs(warehouse_dir).values()
    gold = TableCatalog(spark, gold_dir)
    before = _snapshot_facts(gold, is_after=False)

    def replace_stations() -> None:
        try:
            ingest.load_weather_stations(spark, landing_dir, raw_dir)
        except EmptyCatalogError as error:
            logger.warning("%s: the stored stations stay", error)

    run_concurrently(
        spark,
        lambda: upserts.append_new_workbooks(spark, landing_dir, raw_dir, raw_dir),
        lambda: upserts.backfill_readings(spark, landing_dir, raw_dir, raw_dir),
        replace_stations,
    )
    warehouse.full_refresh(spark, raw_dir, staging_dir, gold_dir, labels=labels)
    return publish_report(
        gold,
        "fact_changes",
        _compare_snapshots(before, _snapshot_facts(gold, is_after=True)),
    )
