"""Test that backfills minimize shuffles and rewrites of existing readings."""

import re

import pytest
from pyspark.sql.functions import col

from cropclimate.operators import merges
from cropclimate.plans import upserts
from cropclimate.sources import scratch
from cropclimate.sources.folders import TableCatalog
from cropclimate.sources.slices import swapped_in_slices
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    get_physical_plan,
    collect_sorted,
)

READINGS_TABLE = "raw_weather_measurement"


def test_conflict_candidates_exclude_readings_older_than_fetch(spark):
    load_times = map(at, ["2024-01-02", "2024-02-01", "2024-03-01"])
    rows = [
        ("A", "2024-01-01", float(n), loaded_at)
        for n, loaded_at in enumerate(load_times)
    ]
    existing_df = make_df(spark, READINGS_TABLE, [*rows, ("B", "2024-01-01", 9.0)])
    delays = merges.min_load_delays(make_df(spark, READINGS_TABLE, rows[1:2]))
    assert collect_sorted(
        merges.filter_conflict_candidates(existing_df, delays), "precip_mm"
    ) == [(1.0,), (2.0,)]


def test_upsert_shuffles_each_input_once(spark):
    existing_df = spark.range(6)
    updates_df = spark.range(4, 8)
    with swapped_in_slices(
        existing_df, updates_df.union(updates_df), updates_df, "part", col("id") % 2
    ) as merged_df:
        assert (
            len(
                re.findall(
                    r"^\(\d+\) Exchange", get_physical_plan(merged_df), re.MULTILINE
                )
            )
            == 3
        )
        assert collect_sorted(merged_df) == [(i, i % 2) for i in range(8)]


def test_backfill_above_broadcast_limit_matches_sql(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_KEYS", 0)
    merged_df = upserts.backfill_readings(
        spark, awkward_dir, awkward_dir, str(tmp_path)
    )
    assert_matches_sql(merged_df, "reading_backfill_merge", awkward_dir)


@pytest.mark.parametrize("max_keys", [0, scratch.MAX_BROADCAST_KEYS])
def test_existing_table_is_rewritten_once(
    spark, awkward_dir, tmp_path, monkeypatch, max_keys
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_KEYS", max_keys)
    TableCatalog(spark, tmp_path).table(READINGS_TABLE).replace(
        TableCatalog(spark, awkward_dir).read(READINGS_TABLE)
    )
    merged_df = upserts.backfill_readings(
        spark, awkward_dir, str(tmp_path), str(tmp_path)
    )
    assert_matches_sql(merged_df, "reading_backfill_merge", awkward_dir)
    assert len(list(tmp_path.glob(f"{READINGS_TABLE}/_versions/*.json"))) == 2
