"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode empties the target before it writes, so a failed job leaves no table.
Here Spark writes every change into a new folder, and a small version file then lists the
folders that make up the table::

    <table>/_data/<id>/[part=<n>/]*.parquet
    <table>/_versions/00000001.json

Until that file exists, readers see the previous version. A version also stores progress markers
(``marks``), such as the last micro-batch applied. They are committed atomically with the data, so
a restarted job knows exactly what has been processed. Nothing is deleted unless a writer opts in.
A table supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from cropclimate.errors import (
    ConcurrentWriteError,
    MissingTableError,
    RewrittenSourceError,
    SchemaMismatchError,
)
from cropclimate.sources.files import FileSystem
from cropclimate.sources.scratch import is_broadcastable
from cropclimate.sources.slices import swapped_in_slices

ProgressMarkers = Mapping[str, int]
# A subset of a table's partitions, or None for the whole table.
Partitions = Collection[str] | None

DATA_FOLDER = "_data"
VERSIONS_FOLDER = "_versions"
PARTITION_PATH_PATTERN = r"/part=(-?\d+)/[^/]*$"

_PARTITION_COLUMN = "part"
_UNPARTITIONED = "all"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    is_compaction: bool = False

    def folders_of(self, partitions: Partitions = None) -> list[str]:
        selected = self.folders if partitions is None else partitions
        return [folder for name in selected for folder in self.folders.get(name, [])]

    def without(self, partitions: Partitions) -> "_Version":
        if partitions is None:
            return _Version(self.number)
        retained = {
            name: folders
            for name, folders in self.folders.items()
            if name not in partitions
        }
        return _Version(self.number, self.schema, retained, self.marks)


class Table:
    """A versioned Parquet table stored at ``path``.

    ``partition_by`` is a non-null, low-cardinality integer expression, such as a month or a
    decade. It lets a merge read and rewrite only the affected partitions. All writers of a table
    must use the same expression; readers can omit it. Each partition's files are sorted by
    ``cluster_by`` to enable data skipping for filters on those columns.

    With ``keep_versions`` set to N, this instance deletes the folders it wrote once none of its
    last N versions references them. Folders from other writers or earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        cluster_by: Sequence[str] = (),
        keep_versions: int | None = None,
    ):
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("at least the current version must be kept")
        self.spark = spark
        self.path = path.rstrip("/")
        self._partition_by = partition_by
        self._cluster_by = cluster_by
        self._files = FileSystem(spark, path)
        self._kept: deque[_Version] = deque(maxlen=keep_versions or 0)
        # Maps each data folder written by this instance to its remaining partition folders.
        self._written: dict[str, set[str]] = {}

    def exists(self) -> bool:
        """Return whether at least one version has been committed."""
        return self._files.exists(self._version_file(1))

    def mark(self, name: str) -> int | None:
        """Return the current value of a progress marker, or None if it is not set."""
        return self._current().marks.get(name)

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows(self._current(), partitions)

    def read_version(self, version_number: int) -> DataFrame:
        """Read the table as of the given version."""
        return self._rows(self._version(version_number))

    def read_appended(self, version_numbers: Collection[int]) -> DataFrame:
        """Read the rows appended by the given versions; raise if any of them replaced rows."""
        added_folders = []
        for version_number in version_numbers:
            previous = self._version(version_number - 1)
            version = self._version(version_number)
            old_folders = set(previous.folders_of())
            new_folders = set(version.folders_of())
            if not version.is_compaction:
                if old_folders - new_folders or version_number == 1:
                    raise RewrittenSourceError(
                        f"{self.path} was replaced; stream to a new target"
                    )
                added_folders += new_folders - old_folders
        return self._scan(self._current().schema, added_folders)

    def partitions(self) -> list[str]:
        """List the partitions that contain data."""
        return list(self._current().folders)

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Return the partitions that the rows of ``df`` belong to, or None for the whole table."""
        folders = self._current().folders
        if self._partition_by is None or not folders or _UNPARTITIONED in folders:
            return None
        return {
            str(row[0]) for row in df.select(self._partition_by).distinct().collect()
        }

    def replace(self, df: DataFrame, marks: ProgressMarkers | None = None) -> DataFrame:
        """Overwrite the table, dropping earlier progress markers, and return the new snapshot."""
        version = self._write(self._current().without(None), df, marks)
        self._publish(version)
        return self._rows(version)

    def replace_unless_empty(self, df: DataFrame) -> bool:
        """Overwrite the table unless ``df`` is empty, and return whether it was overwritten."""
        version = self._write(self._current().without(None), df, None)
        has_rows = not self._rows(version).isEmpty()
        if has_rows:
            self._publish(version)
        return has_rows

    def replace_partitions(
        self,
        partitions: Partitions,
        df: DataFrame,
        marks: ProgressMarkers | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``."""
        self._publish(self._write(self._current().without(partitions), df, marks))

    def append(self, df: DataFrame, marks: ProgressMarkers | None = None) -> None:
        """Append ``df`` without rewriting data. Its column names and types must match the table."""
        base = self._current()
        if base.number:
            schema = StructType.fromJson(base.schema)
            expected_types = {
                column.name: column.dataType.simpleString() for column in schema
            }
            if dict(df.dtypes) != expected_types:
                raise SchemaMismatchError(
                    f"{self.path} holds {expected_types}, not {dict(df.dtypes)}"
                )
            df = df.select(*expected_types)
        self._publish(self._write(base, df, marks))

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        marks: ProgressMarkers | None = None,
    ) -> None:
        """Merge ``changes`` into the table by rewriting the affected partitions.

        ``combine`` takes the union of their existing rows and the changes, and returns the rows
        to write.
        """
        base = self._current()
        affected_partitions = self.partitions_of(changes)
        if base.number:
            changes = self._rows(base, affected_partitions).unionByName(changes)
        self._publish(
            self._write(base.without(affected_partitions), combine(changes), marks)
        )

    def replace_keys(
        self, keys: DataFrame, df: DataFrame, marks: ProgressMarkers | None = None
    ) -> None:
        """Delete the rows that match any of ``keys`` and insert ``df`` in a single commit.

        ``keys`` contains only the join key columns, which must determine the partition. Columns
        that exist only in ``df`` are null in the retained rows.
        """
        base = self._current()
        affected_partitions = self.partitions_of(keys)
        pruned_base = base.without(affected_partitions)
        existing = self._rows(base, affected_partitions) if base.number else None
        if existing is None:
            version = self._write(pruned_base, df, marks)
        elif self._partition_by is None or is_broadcastable(keys):
            unmatched = existing.join(keys, keys.columns, "anti")
            version = self._write(
                pruned_base, df.unionByName(unmatched, allowMissingColumns=True), marks
            )
        else:
            with swapped_in_slices(
                existing, keys, df, _PARTITION_COLUMN, self._partition_by
            ) as merged:
                version = self._write_placed(
                    pruned_base, merged, merged.drop(_PARTITION_COLUMN).schema, marks
                )
        self._publish(version)

    def compact(self) -> None:
        """Compact the table into fewer, evenly sized files, preserving its partitioning."""
        base = self._current()
        self._rewrite(base, set(base.folders_of()))

    def compact_newest(self, max_folders: int) -> None:
        """Compact the newest folders of each partition that has more than ``max_folders``.

        Older folders that are larger than all newer ones combined are skipped, so a row is
        rewritten only a logarithmic number of times as appends accumulate.
        """
        base, folders_to_compact = self._current(), set()
        for folders in base.folders.values():
            if len(folders) > max_folders:
                sizes = [
                    self._files.size(f"{self.path}/{folder}") for folder in folders
                ]
                start_indices = (
                    i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
                )
                folders_to_compact.update(folders[next(start_indices, -2) :])
        self._rewrite(base, folders_to_compact)

    def unused_folders(self) -> list[str]:
        """List data folders left by earlier versions and failed writes, for retention cleanup."""
        referenced = {folder.split("/")[1] for folder in self._current().folders_of()}
        root = f"{self.path}/{DATA_FOLDER}"
        return [
            f"{root}/{name}"
            for name in sorted(set(self._files.names(root)) - referenced)
        ]

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/{VERSIONS_FOLDER}/{version_number:08d}.json"

    def _current(self) -> _Version:
        """Find the latest version by exponential search.

        Version numbers are contiguous, so there is no need to list a long history.
        """

        def is_missing(version_number: int) -> bool:
            return not self._files.exists(self._version_file(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self._version(
            bisect_left(
                range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
            )
        )

    def _version(self, version_number: int) -> _Version:
        if not version_number:
            return _Version()
        return _Version(
            **json.loads(self._files.read_text(self._version_file(version_number)))
        )

    def _rows(self, version: _Version, partitions: Partitions = None) -> DataFrame:
        if not version.number:
            raise MissingTableError(f"no table at {self.path}")
        return self._scan(version.schema, version.folders_of(partitions))

    def _scan(self, schema: dict, folders: Collection[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in sorted(folders)]
        df = self.spark.read.schema(StructType.fromJson(schema)).parquet(*paths)
        return df if paths else df.limit(0)

    def _rewrite(self, base: _Version, folders_to_compact: set[str]) -> None:
        """Compact the given folders into a new one, preserving partitions and progress markers."""
        if folders_to_compact:
            partition_from_path = regexp_extract(
                "_metadata.file_path", PARTITION_PATH_PATTERN, 1
            )
            partition_by = (
                None if _UNPARTITIONED in base.folders else partition_from_path
            )
            retained = {
                name: [f for f in folders if f not in folders_to_compact]
                for name, folders in base.folders.items()
            }
            df = self._scan(base.schema, folders_to_compact)
            df = df.hint("rebalance") if partition_by is None else df
            version = self._write_parted(
                replace(base, folders=retained), df, None, partition_by
            )
            self._publish(replace(version, is_compaction=True))

    def _write(
        self, base: _Version, df: DataFrame, marks: ProgressMarkers | None
    ) -> _Version:
        """Stage ``df`` and return an uncommitted version that adds it and ``marks`` to ``base``."""
        return self._write_parted(base, df, marks, self._partition_by)

    def _write_parted(
        self,
        base: _Version,
        df: DataFrame,
        marks: ProgressMarkers | None,
        partition_by: Column | None,
    ) -> _Version:
        if partition_by is None:
            return self._write_placed(base, df, df.schema, marks, is_parted=False)
        # Rebalancing writes one file per small partition and splits skewed ones across tasks.
        partitioned = df.withColumn(_PARTITION_COLUMN, partition_by).hint(
            "rebalance", _PARTITION_COLUMN
        )
        return self._write_placed(base, partitioned, df.schema, marks)

    def _write_placed(
        self,
        base: _Version,
        df: DataFrame,
        schema: StructType,
        marks: ProgressMarkers | None,
        is_parted: bool = True,
    ) -> _Version:
        folder_name = self._files.new_folder_name(f"{self.path}/{DATA_FOLDER}")
        folder = f"{DATA_FOLDER}/{folder_name}"
        output_path = f"{self.path}/{folder}"
        if not is_parted:
            df.write.parquet(output_path)
            written_folders = {_UNPARTITIONED: folder}
        else:
            sorted_df = df.sortWithinPartitions(_PARTITION_COLUMN, *self._cluster_by)
            sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(output_path)
            partition_folders = [
                name
                for name in self._files.names(output_path)
                if name.startswith(f"{_PARTITION_COLUMN}=")
            ]
            written_folders = {
                name.partition("=")[2]: f"{folder}/{name}" for name in partition_folders
            }
        if self._kept.maxlen:
            self._written[folder] = set(written_folders.values())
        updated_folders = {
            name: [*base.folders.get(name, []), new_folder]
            for name, new_folder in written_folders.items()
        }
        marks = {**base.marks, **(marks or {})}
        return _Version(
            base.number + 1, schema.jsonValue(), base.folders | updated_folders, marks
        )

    def _publish(self, version: _Version) -> None:
        version_json = json.dumps(asdict(version))
        if not self._files.publish_text(
            self._version_file(version.number), version_json
        ):
            raise ConcurrentWriteError(f"{self.path} changed during this write")
        self._kept.append(version)
        self._discard_superseded()

    def _discard_superseded(self) -> None:
        referenced = {
            folder for version in self._kept for folder in version.folders_of()
        }
        for folder, partition_folders in list(self._written.items()):
            if partition_folders.isdisjoint(referenced):
                self._files.discard(f"{self.path}/{folder}")
                del self._written[folder]
            else:
                for partition_folder in partition_folders - referenced:
                    self._files.discard(
                        f"{self.path}/{folder}", partition_folder.rpartition("/")[2]
                    )
                partition_folders &= referenced
