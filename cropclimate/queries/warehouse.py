"""Queries on the staging and gold layers, and their full and incremental refreshes."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cropclimate.analytics.crop_weather import with_climate_fact
from cropclimate.errors import RunValidationError
from cropclimate.operators import staging
from cropclimate.operators.common import union_by_name
from cropclimate.operators.gold import FACT_KEY
from cropclimate.plans import incremental, ingest, publishing, updates, warehouse
from cropclimate.plans.steps import meanwhile
from cropclimate.plans.views import RawViews
from cropclimate.sources.folders import TableCatalog
from cropclimate.sources.scratch import create_scratch_dir

# Load-time cutoffs at which incremental queries split raw rows into initial load and increment.
PRODUCTION_FIRST_BUILD = datetime(2024, 1, 1, tzinfo=UTC)
CLIMATE_FIRST_BUILD = datetime(2024, 10, 1, tzinfo=UTC)


def _new_layer_dirs(spark: SparkSession) -> tuple[str, str]:
    root = create_scratch_dir(spark, "warehouse")
    return f"{root}/staging", f"{root}/gold"


def _prepare_warehouse(spark: SparkSession, data_dir: str) -> str:
    root = create_scratch_dir(spark, "warehouse")
    warehouse.build_from_raw(spark, data_dir, root)
    return root


def _build_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    staging_dir, gold_dir = _new_layer_dirs(spark)
    warehouse.stage_production(spark, data_dir, staging_dir)
    (dim_df,) = warehouse.build_dimensions(spark, staging_dir, gold_dir, [name])
    return dim_df.orderBy(dim_df.columns[0])


def stg_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage annual area and production per crop and state."""
    return warehouse.stage_production(
        spark, data_dir, create_scratch_dir(spark, "staging")
    )


def stg_climate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the count of new stations and the mean rainfall per reading by state and year."""
    return warehouse.stage_climate(
        spark, data_dir, create_scratch_dir(spark, "staging")
    )


def station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the station counts for climate staging, without scanning the readings."""
    return staging.station_start_counts(RawViews(spark, data_dir).stations)


def state_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the mean rainfall for climate staging, including years with no new stations."""
    raw = RawViews(spark, data_dir)
    return staging.state_mean_rain(
        raw.stations, staging.station_year_totals(raw.readings)
    )


def production_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production fact's measures directly from raw rows, without writing any table."""
    return RawViews(spark, data_dir).fact


def dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state dimension from production data, with name and region."""
    return _build_dimension(spark, data_dir, "dim_state")


def dim_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crop dimension from production data, with display labels."""
    return _build_dimension(spark, data_dir, "dim_crop")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from production data, with year and decade."""
    return _build_dimension(spark, data_dir, "dim_time")


def fct_annual_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return area, production, yield and change from the prior harvest per year, state and crop."""
    staging_dir, gold_dir = _new_layer_dirs(spark)
    warehouse.stage_production(spark, data_dir, staging_dir)
    warehouse.build_dimensions(spark, staging_dir, gold_dir)
    return warehouse.build_production_fact(spark, staging_dir, gold_dir).orderBy(
        *FACT_KEY
    )


def fct_annual_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station counts and mean rainfall per year and state."""
    staging_dir, gold_dir = _new_layer_dirs(spark)
    with meanwhile(
        spark, lambda: warehouse.stage_climate(spark, data_dir, staging_dir)
    ):
        warehouse.stage_production(spark, data_dir, staging_dir)
        warehouse.build_dimensions(
            spark, staging_dir, gold_dir, ["dim_state", "dim_time"]
        )
    return warehouse.build_climate_fact(spark, staging_dir, gold_dir).orderBy(
        "year", "state_code"
    )


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the seven staging and gold tables and return a summary of them."""
    return warehouse.full_refresh(spark, data_dir, *_new_layer_dirs(spark))


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run key, dimension and staging checks on a freshly built warehouse."""
    layer_dirs = _new_layer_dirs(spark)
    warehouse.full_refresh(spark, data_dir, *layer_dirs)
    return warehouse.check_warehouse(spark, *layer_dirs)


def downloads_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the downloads and join the production and climate facts."""
    root = create_scratch_dir(spark, "warehouse")
    warehouse.build_from_downloads(spark, data_dir, root)
    gold = TableCatalog(spark, f"{root}/gold")
    return with_climate_fact(
        gold.read("fct_annual_production"), gold.read("fct_annual_climate")
    )


def strict_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all tables after each strict run: full refresh, load, and valid-only load."""
    root = _prepare_warehouse(spark, data_dir)
    valid_dir = create_scratch_dir(spark, "landing")
    layer_dirs = warehouse.layer_dirs(root)
    ingest.copy_usable_downloads(spark, data_dir, valid_dir)
    runs = [
        lambda: warehouse.full_refresh(spark, *layer_dirs.values(), strict=True),
        lambda: warehouse.build_from_downloads(spark, data_dir, root, strict=True),
        lambda: warehouse.build_from_downloads(spark, valid_dir, root, strict=True),
    ]
    summaries = []
    for run_number, run in enumerate(runs, 1):
        error_count = 0
        try:
            run()
        except RunValidationError as error:
            error_count = error.faults
        summaries.append(
            warehouse.summarize_tables(spark, layer_dirs).select(
                lit(run_number).alias("run_no"),
                "table_name",
                lit("stopped" if error_count else "completed").alias("outcome"),
                lit(error_count).cast("bigint").alias("faults"),
                "row_count",
                "production_ton",
            )
        )
    return union_by_name(summaries)


def warehouse_update_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both fact tables before and after applying landed downloads to the raw tables."""
    return updates.update_warehouse(
        spark, data_dir, _prepare_warehouse(spark, data_dir)
    )


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all tables as plain Parquet, register them for SQL and return the manifest."""
    root = _prepare_warehouse(spark, data_dir)
    return publishing.publish_warehouse(
        spark, root, create_scratch_dir(spark, "publication")
    )


def production_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production fact, with row change types, after an initial and incremental load."""
    layer_dirs = _new_layer_dirs(spark)
    incremental.refresh_production(
        spark, data_dir, *layer_dirs, loaded_before=PRODUCTION_FIRST_BUILD
    )
    return incremental.refresh_production(spark, data_dir, *layer_dirs)


def climate_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return climate staging after one incremental load, alongside the initial load's values."""
    staging_dir = create_scratch_dir(spark, "staging")
    incremental.refresh_climate(
        spark, data_dir, staging_dir, loaded_before=CLIMATE_FIRST_BUILD
    )
    return incremental.refresh_climate(spark, data_dir, staging_dir)
