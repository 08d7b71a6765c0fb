"""File-based progress tracking for incremental reads of raw tables.

Load timestamps alone cannot identify new rows: a workbook fetched long ago may be appended today.
Instead, a *ledger* records the processed files with their size and modification time. If a file is
later deleted or modified, its partition becomes *stale*: data derived from it must be dropped and
the whole partition reprocessed. The file lists are the same size as Spark's own table listing.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import TimestampType

from cropclimate.operators.common import union_by_name
from cropclimate.sources.files import FileSystem
from cropclimate.sources.tables import PARTITION_PATH_PATTERN, Table

RUN_ID = "refresh_run"
SOURCE_PARTITION = "source_partition"

_MAX_WATERMARK = 2**63 - 1
_LEDGER_SCHEMA = pa.schema(
    {RUN_ID: "int64", "file": "string", "stamp": "string", "read_before": "int64"}
)


@dataclass(frozen=True)
class IncrementalBatch:
    """The ``rows`` to process under run ID ``run``, each tagged with its ``SOURCE_PARTITION``."""

    run: int
    rows: DataFrame
    stale_partitions: list[str]


def _parse_partition(path: str) -> str:
    return match[1] if (match := re.search(PARTITION_PATH_PATTERN, path)) else ""


def _scan(
    source: DataFrame, paths: list[str], start: int | None, end: int
) -> DataFrame:
    df = source.sparkSession.read.schema(source.schema).parquet(*paths)
    partition = regexp_extract("_metadata.file_path", PARTITION_PATH_PATTERN, 1)
    df = df.withColumn(SOURCE_PARTITION, partition)
    if start is not None:
        df = df.filter(f"loaded_at >= timestamp_micros({start}) OR loaded_at IS NULL")
    return (
        df
        if end == _MAX_WATERMARK
        else df.filter(f"loaded_at < timestamp_micros({end})")
    )


def read_incremental_batch(
    source: DataFrame,
    ledger: Table,
    last_run_id: int | None,
    loaded_before: datetime | None = None,
) -> IncrementalBatch | None:
    """Return the changes in ``source`` since ``last_run_id``, or None if there are none.

    The ledger retains the entries of both that run and the new run. The caller commits the new run
    ID in the same table version as its output, so an interrupted run's rows are read again on retry.
    """
    spark, entries = source.sparkSession, []
    if last_run_id is not None:
        entries = ledger.read().filter(col(RUN_ID) == last_run_id).toArrow().to_pylist()
    watermarks = {
        (entry["file"], entry["stamp"]): entry["read_before"] for entry in entries
    }
    uris = source.inputFiles()
    current_files = (
        set(map(FileSystem(spark, uris[0]).identify, uris)) if uris else set()
    )
    stale_partitions = {
        _parse_partition(path) for path, _ in watermarks.keys() - current_files
    }

    cutoff = (
        _MAX_WATERMARK
        if loaded_before is None
        else TimestampType().toInternal(loaded_before)
    )
    run_id = (ledger.mark(RUN_ID) or 0) + 1
    pending_files = defaultdict(list)
    for path, fingerprint in sorted(current_files):
        start = (
            None
            if _parse_partition(path) in stale_partitions
            else watermarks.get((path, fingerprint))
        )
        end = cutoff if start is None else max(start, cutoff)
        entries.append(
            {RUN_ID: run_id, "file": path, "stamp": fingerprint, "read_before": end}
        )
        if start != end:
            pending_files[start].append(path)
    if last_run_id is not None and not pending_files and not stale_partitions:
        return None
    ledger_df = spark.createDataFrame(pa.Table.from_pylist(entries, _LEDGER_SCHEMA))
    ledger.replace(ledger_df.coalesce(1), {RUN_ID: run_id})
    empty_df = source.withColumn(SOURCE_PARTITION, lit("")).limit(0)
    scans = [
        _scan(source, paths, start, cutoff) for start, paths in pending_files.items()
    ]
    return IncrementalBatch(
        run_id, union_by_name([empty_df, *scans]), sorted(stale_partitions)
    )
