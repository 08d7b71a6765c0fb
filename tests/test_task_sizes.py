"""Test that shuffle partition counts scale with the size of the readings without changing results."""

import re
from datetime import date, timedelta

import pytest

from cropclimate.plans.views import RawViews
from cropclimate.queries.catalog import QUERIES
from cropclimate.sources import sizing
from cropclimate.streaming import rainfall
from tests.support import assert_matches_sql, write_all_tables, get_physical_plan

DAYS = [str(date(2023, 9, 1) + timedelta(n)) for n in range(150)]
READINGS = [
    (code, day, float(n % 7 * 4)) for code in "AAB" for n, day in enumerate(DAYS)
]


@pytest.fixture
def raw(spark, tmp_path, monkeypatch):
    """Build a raw layer and set the task size so its readings need about two tasks per core."""
    raw_dir = tmp_path / "raw data"
    write_all_tables(
        raw_dir,
        raw_weather_measurement=READINGS,
        raw_weather_station=[("A", "A", "MT")],
    )
    total_bytes = sum(
        file.stat().st_size
        for file in raw_dir.glob("raw_weather_measurement.parquet/*")
    )
    bytes_per_task = total_bytes // (2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(sizing, "FILE_BYTES_PER_TASK", bytes_per_task)
    return RawViews(spark, raw_dir)


def get_repartition_counts(df) -> list[int]:
    return list(
        map(int, re.findall(r", (\d+)\), REPARTITION_BY_NUM", get_physical_plan(df)))
    )


def test_extreme_indices_deduplicate_and_sort_with_estimated_task_count(spark, raw):
    indices_df = QUERIES["rainfall_extreme_indices"](spark, raw.path)
    assert (
        get_repartition_counts(indices_df)
        == [sizing.estimate_task_count(raw.readings)] * 2
    )
    assert_matches_sql(indices_df, "rainfall_extreme_indices", raw.path)


def test_onset_detection_uses_estimated_task_count(spark, raw):
    onsets_df = QUERIES["rainy_season_onset"](spark, raw.path)
    assert (
        get_repartition_counts(onsets_df)
        == [sizing.estimate_task_count(raw.readings)] * 2
    )
    assert_matches_sql(onsets_df, "rainy_season_onset", raw.path)


def test_state_rainfall_deduplicates_with_estimated_task_count(spark, raw):
    readings_df = raw.readings.selectExpr(
        "*", "cd_estacao AS state_code", "true AS is_new"
    )
    assert get_repartition_counts(
        rainfall._compute_state_day_increments(readings_df)
    ) == [sizing.estimate_task_count(readings_df)]
    totals_df = QUERIES["stream_state_rainfall"](spark, raw.path)
    assert_matches_sql(totals_df, "stream_state_rainfall", raw.path)
