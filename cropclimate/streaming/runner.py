"""Run file streams that apply each micro-batch to their target tables exactly once.

Readings may arrive years late and must still be processed, so no watermark could ever evict their
state in Spark. The streams therefore store state in partitioned tables, and each batch reads only
the partitions it affects. After a restart Spark replays the unfinished batch; each table records
its last committed batch ID and independently skips batches it has already applied.

Plain Parquet sources are streamed from their data files. Tables written by this library are
streamed from their version files, so batches contain complete appends and never see failed writes.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cropclimate import schemas
from cropclimate.sources.folders import TableCatalog
from cropclimate.sources.scratch import materialize, temporary_scratch_dir
from cropclimate.sources.tables import VERSIONS_FOLDER, Partitions, Table

MAX_FOLDERS_PER_PARTITION = 16

_LAST_BATCH = "stream_batch"


@dataclass(frozen=True)
class Pace:
    """Options for running a stream. By default it processes all available data and then stops.

    With ``keep_versions``, a run deletes files it wrote once that many newer table versions no
    longer reference them. Set it to cover all versions committed during the slowest read.
    """

    files_per_batch: int | None = None
    every_seconds: int | None = None
    keep_versions: int | None = None

    def run(self, writer: DataStreamWriter) -> None:
        """Start or resume the streaming query and block until it terminates."""
        if self.every_seconds is None:
            trigger = {"availableNow": True}
        else:
            trigger = {"processingTime": f"{self.every_seconds} seconds"}
        query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@dataclass(frozen=True)
class Batch:
    """A micro-batch with idempotent table writes, making it safe to replay."""

    rows: DataFrame
    number: int
    scratch: str

    @property
    def is_first(self) -> bool:
        """Whether no rows were processed before this batch."""
        return self.number <= 0

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in scratch storage for the duration of the batch."""
        return materialize(df, self.scratch)

    def append_once(self, table: Table, df: DataFrame) -> None:
        """Call :meth:`Table.append` unless this batch is committed, then compact small folders."""
        if self._is_new_to(table):
            table.append(df, {_LAST_BATCH: self.number})
        table.compact_newest(MAX_FOLDERS_PER_PARTITION)

    def replace_once(self, table: Table, partitions: Partitions, df: DataFrame) -> None:
        """Call :meth:`Table.replace_partitions` unless this batch is already committed."""
        if self._is_new_to(table):
            table.replace_partitions(partitions, df, {_LAST_BATCH: self.number})

    def merge_once(
        self,
        table: Table,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Call :meth:`Table.merge` unless this batch is already committed."""
        if self._is_new_to(table):
            # Merging into an existing table scans the changes twice: for partitions, then in full.
            changes = self.materialize(changes) if table.exists() else changes
            table.merge(changes, merge_fn, {_LAST_BATCH: self.number})

    def _is_new_to(self, table: Table) -> bool:
        last_batch_id = table.mark(_LAST_BATCH)
        return last_batch_id is None or last_batch_id < self.number


def run_stream(
    table: Table,
    source: TableCatalog,
    name: str,
    batch_fn: Callable[[Batch], None],
    options: Pace,
) -> DataFrame:
    """Apply ``batch_fn`` to each micro-batch of source table ``name`` and return the target table.

    The checkpoint is stored in the target table's directory to keep the two in sync.
    """
    spark = table.spark
    source_table = source.table(name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch_dir(spark, "batch") as scratch_dir:
            batch_fn(
                Batch(batch_df.select(*schemas.TABLES[name]), batch_id, scratch_dir)
            )

    def process_versions(versions_df: DataFrame, batch_id: int) -> None:
        new_versions = [version.number for version in versions_df.collect()]
        batch_df = (
            source_table.read_appended(new_versions)
            if batch_id
            else source_table.read_version(max(new_versions))
        )
        process_batch(batch_df, batch_id)

    if source_table.exists():
        reader = spark.readStream.schema("number long").option(
            "pathGlobFilter", "*.json"
        )
        versions_df = reader.json(f"{source_table.path}/{VERSIONS_FOLDER}")
        writer = versions_df.writeStream.foreachBatch(process_versions)
    else:
        writer = source.read_stream(
            name, options.files_per_batch
        ).writeStream.foreachBatch(process_batch)
    options.run(writer.option("checkpointLocation", f"{table.path}/_checkpoint"))
    if not table.exists():
        # No data has arrived yet. Create the tables with an empty batch that precedes batch 0.
        process_batch(spark.createDataFrame([], schemas.get_schema_ddl(name)), -1)
    return table.read()
