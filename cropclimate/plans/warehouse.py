"""Full builds of the staging and gold layers. Each table is built from stored upstream tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cropclimate import schemas
from cropclimate.errors import RunValidationError, ReconciliationError
from cropclimate.operators import gold as star
from cropclimate.operators import integrity
from cropclimate.operators import staging as stage
from cropclimate.operators.common import union_by_name
from cropclimate.plans import ingest
from cropclimate.plans.steps import (
    meanwhile,
    publish_report,
    quarantining,
    run_concurrently,
)
from cropclimate.sources.folders import TableCatalog

# Optional overrides for the station catalog's ``automatic``, ``manual`` and ``active`` labels.
Labels = Mapping[str, str] | None

DIMENSIONS = {
    "dim_state": star.dim_state,
    "dim_crop": star.dim_crop,
    "dim_time": star.dim_time,
}
LAYER_TABLES = {
    "raw": tuple(schemas.RAW_TABLES),
    "staging": ("stg_production", "stg_climate_by_state"),
    "gold": (*DIMENSIONS, "fct_annual_production", "fct_annual_climate"),
}


def layer_dirs(warehouse_dir: str) -> dict[str, str]:
    """Return the warehouse's ``raw``, ``staging`` and ``gold`` directories, keyed by layer."""
    return {layer: f"{warehouse_dir}/{layer}" for layer in LAYER_TABLES}


def read_staging_input(raw: TableCatalog, name: str) -> DataFrame:
    """Read a raw table, requiring the columns staging uses, as missing ones would read as null."""
    raw.require(name, stage.REQUIRED_COLUMNS[name])
    return raw.read(name)


def stage_production(
    spark: SparkSession, raw_dir: str, staging_dir: str, strict: bool = False
) -> DataFrame:
    """Overwrite ``stg_production`` and return it.

    Rows with an unparseable season are quarantined; with ``strict``, the job fails before writing.
    """
    harvest = read_staging_input(TableCatalog(spark, raw_dir), "raw_crop_harvest")
    staging = TableCatalog(spark, staging_dir)
    with quarantining(
        staging, "raw_crop_harvest", stage.rejected_harvest(harvest), strict
    ):
        return staging.table("stg_production").replace(stage.stg_production(harvest))


def stage_climate(
    spark: SparkSession, raw_dir: str, staging_dir: str, labels: Labels = None
) -> DataFrame:
    """Overwrite ``stg_climate_by_state`` and return it."""
    raw = TableCatalog(spark, raw_dir)
    climate = stage.stg_climate_by_state(
        read_staging_input(raw, "raw_weather_station"),
        read_staging_input(raw, "raw_weather_measurement"),
        **(labels or {}),
    )
    return (
        TableCatalog(spark, staging_dir).table("stg_climate_by_state").replace(climate)
    )


def build_dimensions(
    spark: SparkSession,
    staging_dir: str,
    gold_dir: str,
    names: Sequence[str] = tuple(DIMENSIONS),
) -> list[DataFrame]:
    """Rebuild the named dimensions from the ``stg_production`` table and return them."""
    production = TableCatalog(spark, staging_dir).read("stg_production")
    gold = TableCatalog(spark, gold_dir)

    def build_dimension(name: str) -> DataFrame:
        return gold.table(name).replace(DIMENSIONS[name](production))

    return run_concurrently(spark, *(partial(build_dimension, name) for name in names))


def build_production_fact(
    spark: SparkSession, staging_dir: str, gold_dir: str
) -> DataFrame:
    """Replace ``fct_annual_production`` from stored staging and dimensions, and return it."""
    production = TableCatalog(spark, staging_dir).read("stg_production")
    gold = TableCatalog(spark, gold_dir)
    fact = star.fct_annual_production(production, *map(gold.read, DIMENSIONS))
    return gold.table("fct_annual_production").replace(fact)


def build_climate_fact(
    spark: SparkSession, staging_dir: str, gold_dir: str
) -> DataFrame:
    """Rebuild ``fct_annual_climate`` from the staging and dimension tables and return it."""
    climate = TableCatalog(spark, staging_dir).read("stg_climate_by_state")
    gold = TableCatalog(spark, gold_dir)
    fact = star.fct_annual_climate(
        climate, gold.read("dim_state"), gold.read("dim_time")
    )
    return gold.table("fct_annual_climate").replace(fact)


def _rebuild(
    spark: SparkSession, raw_dir: str, staging_dir: str, gold_dir: str, labels: Labels
) -> None:
    with meanwhile(spark, lambda: stage_climate(spark, raw_dir, staging_dir, labels)):
        stage_production(spark, raw_dir, staging_dir)
        build_dimensions(spark, staging_dir, gold_dir)
    run_concurrently(
        spark,
        lambda: build_production_fact(spark, staging_dir, gold_dir),
        lambda: build_climate_fact(spark, staging_dir, gold_dir),
    )


def _summarize_table(name: str, layer: str, df: DataFrame) -> DataFrame:
    def column_or_null(column: str, dtype: str) -> Column:
        return col(column) if column in df.columns else lit(None).cast(dtype)

    return df.agg(
        lit(name).alias("table_name"),
        lit(layer).alias("layer"),
        count("*").alias("row_count"),
        F.min(column_or_null("year", "bigint")).alias("first_year"),
        F.max(column_or_null("year", "bigint")).alias("last_year"),
        F.sum(column_or_null("production_ton", "double")).alias("production_ton"),
        F.sum(column_or_null("station_count", "bigint")).alias("station_count"),
    )


def summarize_tables(spark: SparkSession, dirs: Mapping[str, str]) -> DataFrame:
    """Return one summary row for each table currently stored in the given layers."""
    summaries = [
        _summarize_table(name, layer, TableCatalog(spark, path).read(name))
        for layer, path in dirs.items()
        for name in LAYER_TABLES[layer]
    ]
    return union_by_name(summaries)


def _report_tables(spark: SparkSession, dirs: Mapping[str, str]) -> DataFrame:
    gold = TableCatalog(spark, dirs["gold"])
    return publish_report(gold, "stored_tables", summarize_tables(spark, dirs))


def _raise_on_faults(failures: DataFrame, catalog: TableCatalog) -> None:
    if failure_count := publish_report(catalog, "faults", failures).count():
        raise RunValidationError(failure_count, catalog.report("faults").path)


def full_refresh(
    spark: SparkSession,
    raw_dir: str,
    staging_dir: str,
    gold_dir: str,
    strict: bool = False,
    labels: Labels = None,
) -> DataFrame:
    """Rebuild the seven staging and gold tables, and return one summary row for each.

    The raw schemas are validated first. Each table is fully overwritten, so a failed job can
    simply be rerun. With ``strict``, unparseable seasons fail the job before any table is
    overwritten, and are listed in the staging layer's ``faults`` report.
    """
    raw = TableCatalog(spark, raw_dir)
    inputs = {name: read_staging_input(raw, name) for name in stage.REQUIRED_COLUMNS}
    if strict:
        _raise_on_faults(
            stage.rejected_harvest(inputs["raw_crop_harvest"]),
            TableCatalog(spark, staging_dir),
        )
    _rebuild(spark, raw_dir, staging_dir, gold_dir, labels)
    return _report_tables(spark, {"staging": staging_dir, "gold": gold_dir})


def build_from_raw(
    spark: SparkSession, raw_dir: str, warehouse_dir: str, labels: Labels = None
) -> DataFrame:
    """Bootstrap a warehouse by copying four existing raw tables, then build staging and gold."""
    source = TableCatalog(spark, raw_dir)
    dirs = layer_dirs(warehouse_dir)
    raw = TableCatalog(spark, dirs["raw"])
    for name, columns in stage.REQUIRED_COLUMNS.items():
        source.require(name, columns)
    copy_steps = (
        partial(raw.table(name).replace, source.read(name))
        for name in LAYER_TABLES["raw"]
    )
    run_concurrently(spark, *copy_steps)
    _rebuild(spark, *dirs.values(), labels)
    return _report_tables(spark, dirs)


def build_from_downloads(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    strict: bool = False,
    labels: Labels = None,
) -> DataFrame:
    """Run all ingestion jobs and rebuild the ``raw``, ``staging`` and ``gold`` layers.

    Returns one summary row for each of the eleven tables. With ``strict``, rejected downloads or
    an empty station catalog fail the job before any table is overwritten, and are listed in the
    raw layer's ``faults`` report.
    """
    dirs = layer_dirs(warehouse_dir)
    raw_dir = dirs["raw"]
    if strict:
        _raise_on_faults(
            ingest.download_faults(TableCatalog(spark, landing_dir)),
            TableCatalog(spark, raw_dir),
        )
    with meanwhile(spark, lambda: ingest.load_farm_survey(spark, landing_dir, raw_dir)):
        run_concurrently(
            spark,
            lambda: ingest.load_crop_workbooks(spark, landing_dir, raw_dir),
            lambda: ingest.load_weather(spark, landing_dir, raw_dir),
        )
        _rebuild(spark, *dirs.values(), labels)
    return _report_tables(spark, dirs)


def check_warehouse(
    spark: SparkSession, staging_dir: str, gold_dir: str, strict: bool = False
) -> DataFrame:
    """Report integrity checks on the staging and gold tables; if ``strict``, fail on violations."""
    catalogs = {
        "staging": TableCatalog(spark, staging_dir),
        "gold": TableCatalog(spark, gold_dir),
    }
    tables = {
        name: catalogs[layer].read(name)
        for layer in catalogs
        for name in LAYER_TABLES[layer]
    }
    report = publish_report(
        catalogs["gold"], "integrity", integrity.check_tables(tables)
    )
    if strict and (failed_check := report.filter("violations > 0").first()):
        raise ReconciliationError(
            f"the warehouse fails a check: {failed_check.asDict()}"
        )
    return report
