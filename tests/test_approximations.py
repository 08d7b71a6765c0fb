"""Test that approximate results are within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from cropclimate.analytics.analogs import find_nearest_profiles
from cropclimate.queries import quality
from cropclimate.queries.duckdb_sql import load_statement
from tests.support import run_duckdb_query


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def exact(query_name, data_dir) -> pd.DataFrame:
    return run_duckdb_query(load_statement(query_name), data_dir).to_pandas(
        date_as_object=False
    )


def load_valid_readings(data_dir) -> pd.DataFrame:
    readings = exact("dated_readings", data_dir)
    return readings[readings.is_valid.eq(True)]


def is_quantile(value, values, q, tolerance):
    min_rank = (values < value).sum() + 1
    max_rank = (values <= value).sum()
    margin = tolerance * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - margin <= q * len(values) <= max_rank + margin
    )


def test_quantiles_are_within_tolerance(spark, data):
    readings = (
        load_valid_readings(data)
        .query("precip_mm > 0")
        .merge(exact("station_directory", data))
    )
    groups = readings.groupby(["state_code", readings.rain_date.dt.month]).precip_mm
    rows = quality.approx_rainfall_quantiles(spark, data).collect()
    assert len(rows) == groups.ngroups
    for state, month, count, *estimates in rows:
        values = groups.get_group((state, month))
        assert count == len(values)
        assert all(
            is_quantile(e, values, q, 0.005)
            for e, q in zip(estimates, (0.5, 0.9, 0.99))
        )


def test_reporting_coverage_is_within_tolerance(spark, data):
    readings = load_valid_readings(data)
    months = readings.measurement_date.str[:7]
    readings_by_period = {
        "all": readings,
        **dict(list(readings.groupby(months))),
        **dict(list(readings.groupby(months.str[:4]))),
    }
    rows = quality.approx_reporting_coverage(spark, data).collect()
    assert sorted(row.period for row in rows) == sorted(readings_by_period)
    for row in rows:
        period_pdf = readings_by_period[row.period][["cd_estacao", "rain_date"]]
        assert row.row_count == len(period_pdf)
        assert row.stations == pytest.approx(
            period_pdf.cd_estacao.nunique(), rel=0.05, abs=2
        )
        assert row.station_days == pytest.approx(
            len(period_pdf.drop_duplicates()), rel=0.05, abs=2
        )


def test_raw_profile_is_within_tolerance(spark, data):
    rows = quality.approx_raw_profile(spark, data).collect()
    assert len(rows) == 38
    for row in rows:
        table = run_duckdb_query(
            f"SELECT {row.column_name} FROM {row.table_name}", data
        )
        column = table[0].to_pandas()
        values = (
            column[np.isfinite(column)] if column.dtype == float else column.dropna()
        )
        assert (row.row_count, row.null_count) == (
            len(column),
            len(column) - len(values),
        )
        assert row.distinct_values == pytest.approx(values.nunique(), rel=0.05, abs=2)
        if column.dtype == float:
            assert (row.min_value, row.max_value) == (values.min(), values.max())
            assert is_quantile(row.median_value, values, 0.5, 0.01)
        else:
            assert row[-3:] == (None, None, None)


def find_analogs(spark, stations, amounts, **options):
    profiles = pd.DataFrame(
        {
            "cd_estacao": stations,
            "year": range(len(amounts)),
            "amounts": amounts.tolist(),
        }
    )
    return find_nearest_profiles(spark.createDataFrame(profiles), **options).toPandas()


def test_analogs_approximate_nearest_neighbors_with_small_blocks(spark):
    rng = np.random.default_rng(4)
    amounts = np.vstack([rng.gamma(3, 40, (4000, 12)), np.zeros((2000, 12))])
    stations = np.arange(len(amounts)) // 4
    analogs = find_analogs(spark, stations.astype(str), amounts, block_rows=256)
    squared_norms = (amounts**2).sum(axis=1)
    distances = np.sqrt(
        (squared_norms[:, None] + squared_norms - 2 * amounts @ amounts.T).clip(0)
    )
    distances[stations[:, None] == stations] = np.inf
    exact_distances = np.sort(np.partition(distances, 3, axis=1)[:, :3], axis=1)[
        analogs.year, analogs.analog_rank - 1
    ]
    assert (
        len(analogs)
        == len(analogs.drop_duplicates(["year", "analog_year"]))
        == 3 * len(amounts)
    )
    assert np.allclose(
        analogs.distance_mm, distances[analogs.year, analogs.analog_year]
    )
    assert (analogs.distance_mm <= 1.2 * exact_distances)[
        analogs.year < 4000
    ].mean() >= 0.95


def test_analogs_exclude_same_station(spark):
    analogs = find_analogs(spark, ["A", "A", "B"], np.eye(12)[:3])
    assert sorted(zip(analogs.year, analogs.analog_year)) == [
        (0, 2),
        (1, 2),
        (2, 0),
        (2, 1),
    ]
