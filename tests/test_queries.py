"""Test every query against its reference SQL on sample, edge-case and empty data."""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from cropclimate.errors import EmptyCatalogError
from cropclimate.queries.catalog import QUERIES
from cropclimate.queries.duckdb_sql import has_statement, load_statement
from tests.support import (
    assert_tables_equal,
    run_duckdb_query,
    write_all_tables,
    get_physical_plan,
)

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
QUERIES_REQUIRING_CATALOG = [
    "ingest_weather_stations",
    "ingest_weather_readings",
    "downloads_to_gold",
]
# These queries report table statistics, so they return rows even when the tables are empty.
COUNT_COLUMNS = {
    "warehouse_full_refresh": "row_count",
    "strict_warehouse_run": "row_count",
    "warehouse_publish": "row_count",
    "warehouse_integrity": "checked",
    "approx_raw_profile": "row_count",
}


def run_all(spark, data_dir, names, inspect=lambda df: None):
    """Return a completed future per query name. The queries are small, so they run concurrently."""

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        inspect(df)
        return df.toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    return run_all(spark, sample_dir, QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def on_nothing(spark, tmp_path_factory):
    return run_all(spark, write_all_tables(tmp_path_factory.mktemp("empty")), QUERIES)


@pytest.fixture(scope="module")
def plans():
    return []


@pytest.fixture(scope="module")
def on_awkward(spark, awkward_dir, plans):
    """Run all queries on edge-case data, recording each result and write plan in ``plans``."""
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        return run_all(
            spark, awkward_dir, QUERIES, lambda df: plans.append(get_physical_plan(df))
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_data(on_sample, sample_dir, name):
    assert_tables_equal(
        on_sample[name].result(), run_duckdb_query(load_statement(name), sample_dir)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_edge_case_data(on_awkward, awkward_dir, name):
    result = on_awkward[name].result()
    assert len(result)
    if name in QUERIES_WITH_SQL:
        assert_tables_equal(result, run_duckdb_query(load_statement(name), awkward_dir))


@pytest.mark.parametrize(
    "unscalable",
    [
        pytest.param("CartesianProduct|NestedLoopJoin", id="all pairs"),
        pytest.param(
            r"windowspecdefinition\((specified|\w+#\w+ (ASC|DESC))", id="global window"
        ),
        pytest.param("BatchEvalPython", id="row-wise Python"),
    ],
)
def test_plans_avoid_unscalable_operators(on_awkward, plans, unscalable):
    assert len(plans) > len(on_awkward)
    assert not [plan for plan in plans if re.search(unscalable, plan)]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_REQUIRING_CATALOG]
)
def test_empty_tables(on_nothing, name):
    result = on_nothing[name].result()
    if name in COUNT_COLUMNS:
        assert set(result[COUNT_COLUMNS[name]].to_pylist()) == {0}
    else:
        assert not len(result)


@pytest.mark.parametrize("name", QUERIES_REQUIRING_CATALOG)
def test_empty_catalog_raises(on_nothing, name):
    with pytest.raises(EmptyCatalogError):
        on_nothing[name].result()
