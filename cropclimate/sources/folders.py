"""Catalog of the tables in a directory, such as the landing zone or a warehouse layer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from cropclimate import schemas
from cropclimate.errors import MissingTableError, SchemaMismatchError
from cropclimate.sources.files import FileSystem
from cropclimate.sources.tables import DATA_FOLDER, Table


def repartition_downloads(df: DataFrame) -> DataFrame:
    """Repartition a scan of downloads by ID if it would leave most cores idle.

    Downloads compress so well that a scan of a few megabytes can expand to gigabytes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism / 2:
        return df
    return df.repartition(parallelism, df.columns[0])


class TableCatalog:
    """Resolves tables by name under a base path.

    A table is either a versioned table written by this library, or plain Parquet (a file or a
    directory) named ``<name>`` or ``<name>.parquet``; the former takes precedence. Rejected rows
    go to ``quarantine/<name>``, and job summaries to ``reports/<name>``. ``keep_versions`` is
    passed to every :class:`Table`.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: int | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._keep_versions = keep_versions

    def table(
        self,
        name: str,
        partition_by: Column | None = None,
        cluster_by: Sequence[str] = (),
    ) -> Table:
        """Return a writable handle to the named table."""
        path = f"{self.path}/{name}"
        return Table(self.spark, path, partition_by, cluster_by, self._keep_versions)

    def quarantine(self, name: str) -> Table:
        """Return the named quarantine table, which holds rejected input."""
        return self.table(f"quarantine/{name}")

    def report(self, name: str) -> Table:
        """Return the named report table."""
        return self.table(f"reports/{name}")

    def has(self, name: str) -> bool:
        """Return whether a versioned or plain Parquet table with this name exists."""
        return self.table(name).exists() or bool(self._plain_locations(name))

    def read(self, name: str) -> DataFrame:
        """Read a table, using the declared schema for landing and raw tables."""
        return self._read(
            name, schemas.get_schema_ddl(name) if name in schemas.TABLES else None
        )

    def read_downloads(self, name: str) -> DataFrame:
        """Read a landing table, repartitioning if needed to parse all its content in parallel."""
        return repartition_downloads(self.read(name))

    def read_stream(
        self, name: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Read a plain Parquet landing or raw table as a streaming file source."""
        if not self._plain_locations(name):
            raise MissingTableError(
                f"no plain Parquet table {name} to follow in {self.path}"
            )
        reader = self.spark.readStream.schema(schemas.get_schema_ddl(name))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(f"{self.path}/{{{name},{name}.parquet}}")

    def require(self, name: str, columns: Sequence[str]) -> None:
        """Raise unless the table exists and has these columns with their declared types."""
        actual_types = dict(self._read(name, None).dtypes)
        expected_types = schemas.TABLES[name]
        mismatches = [
            f"{c} {expected_types[c]}"
            for c in columns
            if actual_types.get(c) != expected_types[c]
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"{name} in {self.path} lacks {', '.join(mismatches)}"
            )

    def _plain_locations(self, name: str) -> list[str]:
        """Return the table's plain Parquet paths, or an empty list if a versioned table exists."""
        fs = FileSystem(self.spark, self.path)

        def is_plain_parquet(path: str) -> bool:
            if fs.exists(f"{path}/{DATA_FOLDER}"):
                # The first versioned write failed here; any pre-existing data is still valid.
                return any(entry[0] not in "._" for entry in fs.names(path))
            return fs.exists(path)

        candidates = [f"{self.path}/{name}", f"{self.path}/{name}.parquet"]
        return (
            []
            if self.table(name).exists()
            else list(filter(is_plain_parquet, candidates))
        )

    def _read(self, name: str, schema: str | None) -> DataFrame:
        table = self.table(name)
        if table.exists():
            return table.read()
        paths = self._plain_locations(name)
        if not paths:
            raise MissingTableError(f"no table {name} in {self.path}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*paths)
