"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from cropclimate.errors import CropClimateError
from cropclimate.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_KEYS = 1_000_000


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise CropClimateError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors share"
    )


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    return FileSystem(spark, checkpoint_dir).make_temporary_folder(
        checkpoint_dir, f"cropclimate-{purpose}"
    )


def temporary_scratch_dir(
    spark: SparkSession, purpose: str
) -> AbstractContextManager[str]:
    """Create a scratch directory scoped to a ``with`` block, for long-running applications."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    return FileSystem(spark, checkpoint_dir).short_lived_folder(
        checkpoint_dir, f"cropclimate-{purpose}"
    )


def materialize(rows: DataFrame, scratch: str | None = None) -> DataFrame:
    """Write ``rows`` to ``scratch`` (by default a new scratch directory) and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so a later join broadcasts the result only if it is small, and
    otherwise uses a shuffle join whose skewed partitions adaptive query execution can split.
    """
    spark = rows.sparkSession
    path = f"{scratch or create_scratch_dir(spark, 'rows')}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def is_broadcastable(keys: DataFrame) -> bool:
    """Return whether the materialized keys are within the broadcast row limit."""
    return keys.count() <= MAX_BROADCAST_KEYS


def prevent_large_broadcast(keys: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if the materialized keys exceed the broadcast row limit.

    Spark decides to broadcast by file size, but millions of codes and dates fit in a few megabytes.
    """
    return keys if is_broadcastable(keys) else keys.hint("merge")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block, without truncating the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
