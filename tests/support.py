"""Helpers for building small input tables and comparing results against DuckDB."""

import json
import math
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cropclimate import schemas
from cropclimate.queries.duckdb_sql import load_statement
from cropclimate.sources.files import FileSystem

_SHEET = pa.struct({"sheet_name": pa.string(), "grid": pa.list_(pa.list_(pa.string()))})
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.SHEETS_TYPE: pa.list_(_SHEET),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


_DEFAULTS = {
    "loaded_at": at("2024-06-01"),
    "fetched_at": at("2025-01-01"),
    "http_status": 200,
    "station_type": "T",
    "page_token": "p1",
    "tabela": "1612",
    "data_inicio": "2020-01-01",
    "data_fim": "2024-12-31",
}


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build a landing or raw table from dicts or tuples of leading columns, applying defaults."""
    columns = schemas.TABLES[name]
    records = [
        _DEFAULTS | (row if isinstance(row, dict) else dict(zip(columns, row)))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({c: _ARROW_TYPES[t] for c, t in columns.items()})
    )


def make_df(spark, name: str, rows):
    """Build a landing or raw DataFrame. See `make_arrow_table` for the row format."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_rows(data_dir: Path, name: str, rows) -> str:
    """Append rows to the named table in `data_dir` as a single Parquet file."""
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, data_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def write_all_tables(data_dir: Path, **tables) -> str:
    """Write all eight tables to `data_dir`, leaving unspecified tables empty."""
    for name in schemas.TABLES:
        write_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def make_response(response_id: int, records, **columns) -> dict:
    """Build a landing response row, JSON-encoding `records` unless it is a string or None."""
    body = (
        records if records is None or isinstance(records, str) else json.dumps(records)
    )
    return {"response_id": response_id, "body": body, **columns}


def make_workbook(workbook_id: int, crop: str, *grids, **columns) -> dict:
    """Build a landing workbook row with one sheet per grid. Each grid starts at its header row."""
    sheets = [
        {"sheet_name": "sheet", "grid": [["title"]] * 5 + list(grid)} for grid in grids
    ]
    return {"workbook_id": workbook_id, "produto": crop, "sheets": sheets, **columns}


def collect_sorted(df, *columns) -> list[tuple]:
    """Collect all or selected columns as row tuples, sorted ascending with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(row.values()) for row in _sort_by_all_columns(table).to_pylist()]


def get_physical_plan(df) -> str:
    """Return the DataFrame's formatted physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def run_duckdb_query(sql: str, data_dir) -> pa.Table:
    """Query `data_dir` with DuckDB. Missing tables are empty and missing columns are null."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.register(f"declared_{name}", make_arrow_table(name, []))
            path = Path(data_dir) / f"{name}.parquet"
            view_sql = f"CREATE VIEW {name} AS FROM declared_{name}"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                view_sql += f" UNION ALL BY NAME FROM read_parquet('{files}', union_by_name = true)"
            connection.execute(view_sql)
        return connection.sql(sql).to_arrow_table()


def _sort_by_all_columns(table: pa.Table) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in table.column_names])


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding error does not change the row order."""
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    keys = {name: table[name] for name in table.column_names if name not in float_cols}
    keys |= {name: pc.round(table[name], 5) for name in float_cols}
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return got == wanted


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order (float rtol=1e-9, atol=1e-6)."""
    assert actual.column_names == expected.column_names
    for got, wanted in zip(actual.schema, expected.schema):
        assert (
            got.type.id == wanted.type.id
        ), f"{got.name}: {got.type} is not {wanted.type}"
    assert len(actual) == len(expected)
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.column_names:
        matches = list(
            map(_values_match, actual[name].to_pylist(), expected[name].to_pylist())
        )
        if not all(matches):
            row_index = matches.index(False)
            got, wanted = (
                table.slice(row_index, 1).to_pylist() for table in (actual, expected)
            )
            pytest.fail(f"{name} differs: {got} is not {wanted}")


def assert_matches_sql(df, name: str, data_dir) -> None:
    """Assert that `df` matches the result of running the named SQL file against `data_dir`."""
    assert_tables_equal(df.toArrow(), run_duckdb_query(load_statement(name), data_dir))


@contextmanager
def stopped_before(table: str):
    """Inject and expect a failure just before a commit to the table with this path suffix."""
    original_publish = FileSystem.publish_text

    def publish_or_fail(fs, path, text):
        if f"/{table}/_versions/" in path:
            raise RuntimeError("stopped by the test")
        return original_publish(fs, path, text)

    with mock.patch.object(FileSystem, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
