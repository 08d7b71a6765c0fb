"""Maintenance jobs for tables with frequent appends or overwrites."""

from pyspark.sql import DataFrame, SparkSession

from cropclimate.errors import MissingTableError
from cropclimate.sources.tables import Table


def compact_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compact a table's small files and return its unreferenced directories.

    Do not run this concurrently with other writers. The returned directories are not deleted,
    because readers that started earlier may still need them.
    """
    table = Table(spark, table_dir)
    if not table.exists():
        raise MissingTableError(f"no table at {table_dir}")
    table.compact()
    return spark.createDataFrame(
        list(zip(table.unused_folders())), "unused_folder string"
    )
