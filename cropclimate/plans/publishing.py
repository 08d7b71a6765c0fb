"""Publish the warehouse for downstream tools that do not use this library."""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    zeroifnull,
)

from cropclimate.errors import ReconciliationError
from cropclimate.functions.numbers import finite
from cropclimate.operators.common import union_by_name
from cropclimate.plans.steps import run_concurrently
from cropclimate.plans.warehouse import LAYER_TABLES, layer_dirs
from cropclimate.sources.files import FileSystem
from cropclimate.sources.folders import TableCatalog


def _control_total(column: str, dtype: str) -> Column:
    if dtype == "string":
        return zeroifnull(F.sum(length(column)))
    if dtype in ("bigint", "double"):
        return zeroifnull(F.sum(F.abs(finite(col(column).cast("double")))))
    return lit(None)


def _profile_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """Return one manifest row per column of a published table, scanning its SQL view once."""
    df = spark.table(f"{layer}.{name}")
    column_profiles = [
        struct(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(position).alias("column_no"),
            lit(dtype).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
            _control_total(column, dtype).cast("double").alias("control_total"),
        )
        for position, (column, dtype) in enumerate(df.dtypes, 1)
    ]
    return df.agg(array(*column_profiles).alias("columns")).select(inline("columns"))


def publish_warehouse(
    spark: SparkSession, warehouse_dir: str, publication_dir: str
) -> DataFrame:
    """Publish all eleven tables as plain Parquet with SQL views, and return their manifest.

    Each table is exposed at ``<publication_dir>/<layer>/<name>`` and as the view
    ``<layer>.<name>``. All tables are written to a temporary location and their row counts verified
    before any is promoted, so a failed write leaves the previous publication intact. Replaced
    directories are archived under ``_earlier``.
    """
    root = publication_dir.rstrip("/")
    run_id = uuid.uuid4().hex
    fs = FileSystem(spark, root)
    source_dirs = layer_dirs(warehouse_dir)
    tables = [(layer, name) for layer, names in LAYER_TABLES.items() for name in names]

    def write_draft(layer: str, name: str) -> None:
        df = TableCatalog(spark, source_dirs[layer]).read(name)
        path = f"{root}/drafts/{run_id}/{name}"
        df.write.parquet(path)
        if spark.read.schema(df.schema).parquet(path).count() != df.count():
            raise ReconciliationError(
                f"the copy of {name} at {path} has another number of rows"
            )

    def promote_draft(name: str, path: str) -> None:
        if fs.exists(path):
            fs.move(path, f"{root}/_earlier/{run_id}/{name}")
        fs.move(f"{root}/drafts/{run_id}/{name}", path)

    run_concurrently(spark, *(partial(write_draft, *table) for table in tables))
    for layer, name in tables:
        path = f"{root}/{layer}/{name}"
        promote_draft(name, path)
        db_location = f"{root}/_catalog/{layer}".replace("'", r"\'")
        escaped_path = path.replace("`", "``")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{db_location}'")
        spark.sql(
            f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT * FROM parquet.`{escaped_path}`"
        )
    manifest = union_by_name([_profile_table(spark, *table) for table in tables])
    manifest.write.parquet(f"{root}/drafts/{run_id}/manifest")
    promote_draft("manifest", f"{root}/manifest")
    return spark.read.parquet(f"{root}/manifest")
