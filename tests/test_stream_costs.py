"""Test that small batches need little I/O despite a long history, and that appends are compacted."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from cropclimate.sources.files import FileSystem
from cropclimate.sources.folders import TableCatalog
from cropclimate.sources.tables import Table
from cropclimate.streaming import harvest, monitoring, rainfall, responses, runner
from tests.support import (
    at,
    make_df,
    write_rows,
    get_physical_plan,
    make_response,
    stopped_before,
    collect_sorted,
)

READINGS_TABLE = "raw_weather_measurement"
YEARS = range(1990, 2024)


def count_stored_rows(directory: Path) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in directory.rglob("part-*.parquet")
    )


def make_catalog_response(response_id: int, station_codes) -> dict:
    records = [
        {"CD_ESTACAO": f"S{code}", "CD_SITUACAO": str(response_id)}
        for code in station_codes
    ]
    return make_response(
        response_id, records, fetched_at=at(f"{2000 + response_id}-01-01")
    )


@pytest.mark.parametrize(
    "job, source, history, batch",
    [
        (
            harvest.track_national_estimates,
            "raw_crop_harvest",
            [("Soja", f"{y}/{(y + 1) % 100:02}", "MT", 1.0, None, 1.0) for y in YEARS],
            [("Soja", "2022/23", "MT", 1.0, None, 2.0)],
        ),
        (
            monitoring.detect_outages,
            READINGS_TABLE,
            [("A", None, None, at(f"{year}-01-01")) for year in YEARS],
            [("A", None, None, at("2024-01-01"))],
        ),
        (
            responses.publish_station_changes,
            "station_responses",
            [make_catalog_response(1, range(500))],
            [make_catalog_response(2, [7])],
        ),
    ],
)
def test_single_row_batch_rewrites_small_fraction_of_state(
    spark, tmp_path, job, source, history, batch
):
    job(spark, write_rows(tmp_path, source, history), f"{tmp_path}/out")
    initial_count = count_stored_rows(tmp_path / "out")
    job(spark, write_rows(tmp_path, source, batch), f"{tmp_path}/out")
    assert initial_count < count_stored_rows(tmp_path / "out") < 1.1 * initial_count


def test_reading_log_uses_predicate_pushdown_on_sorted_files(spark, tmp_path):
    log = rainfall._get_reading_log(TableCatalog(spark, tmp_path), "readings")
    history = [
        (code, f"2024-0{m}-{day}", 1.0)
        for code in "BA"
        for m in (1, 2)
        for day in (20, 10)
    ]
    for batch_id, rows in enumerate([history, [("A", "2024-02-10", 2.0)]]):
        batch = runner.Batch(
            make_df(spark, READINGS_TABLE, rows), batch_id, f"{tmp_path}/scratch"
        )
        readings_df = rainfall._log_and_load_readings(log, batch, batch.rows, days=0)
    assert collect_sorted(readings_df, "precip_mm", "is_new") == [
        (1.0, False),
        (2.0, True),
    ]
    assert "GreaterThanOrEqual(rain_date,2024-02-10)" in get_physical_plan(readings_df)
    assert not any("part=202401" in file for file in readings_df.inputFiles())
    for file in Path(log.path).rglob("part-*.parquet"):
        stored = pq.ParquetFile(file).read(["rain_date", "cd_estacao"])
        assert stored == stored.sort_by(
            [(name, "ascending") for name in stored.column_names]
        )


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "MAX_FOLDERS_PER_PARTITION", 4)
    table = Table(spark, str(tmp_path))
    for batch_id in range(20):
        runner.Batch(None, batch_id, "").append_once(
            table, spark.range(batch_id, batch_id + 1, 1, 1)
        )
    assert collect_sorted(table.read()) == [(batch_id,) for batch_id in range(20)]
    versions = [
        json.loads(file.read_text()) for file in tmp_path.glob("_versions/*.json")
    ]
    assert max(len(version["folders"]["all"]) for version in versions) <= 5
    assert count_stored_rows(tmp_path) < 4 * 20


def test_each_committed_append_is_streamed_once(spark, tmp_path):
    table = TableCatalog(spark, tmp_path).table(READINGS_TABLE)
    reading_df = make_df(spark, READINGS_TABLE, [("A", "2024-05-31", 1.0)])

    def run_and_count_rows():
        counts_df = monitoring.monitor_lateness(spark, str(tmp_path), f"{tmp_path}/out")
        return counts_df.first().row_count

    table.replace(reading_df)
    table.replace(reading_df)
    assert run_and_count_rows() == 1
    with stopped_before(READINGS_TABLE):
        table.append(reading_df)
    table.append(reading_df)
    table.compact()
    table.append(reading_df)
    assert run_and_count_rows() == run_and_count_rows() == 3


def test_retention_deletes_only_expired_data_from_same_writer(spark, tmp_path):
    Table(spark, str(tmp_path), col("id") % 2).replace(spark.range(2))
    table = Table(spark, str(tmp_path), col("id") % 2, keep_versions=2)
    table.replace(spark.range(2, 4))
    for even_id in (4, 6, 8):
        previous_df = table.read()
        table.replace_partitions(["0"], spark.range(even_id, even_id + 1))
    assert (collect_sorted(previous_df), collect_sorted(table.read())) == (
        [(3,), (6,)],
        [(3,), (8,)],
    )
    assert collect_sorted(table.read_version(1)) == [(0,), (1,)]
    assert count_stored_rows(tmp_path) == 5 and len(list(tmp_path.glob("_data/*"))) == 4


def test_retention_deletes_compacted_appends_and_uncommitted_writes(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/numbers", keep_versions=1)
    table.append(spark.range(2))
    with stopped_before("numbers"):
        table.append(spark.range(9))
    table.append(spark.range(2, 3))
    table.compact()
    assert (
        collect_sorted(table.read()) == [(0,), (1,), (2,)]
        and not table.unused_folders()
    )


def test_discard_rejects_externally_created_directory(spark, tmp_path):
    with pytest.raises(ValueError):
        FileSystem(spark, str(tmp_path)).discard(str(tmp_path))
    assert tmp_path.exists()


def test_stream_with_retention_keeps_single_copy_of_state(spark, tmp_path):
    for day in range(1, 5):
        estimate = (
            "Soja",
            "2022/23",
            "MT",
            1.0,
            None,
            float(day),
            at(f"2024-01-0{day}"),
        )
        data_dir = write_rows(tmp_path, "raw_crop_harvest", [estimate])
    options = runner.Pace(files_per_batch=1, keep_versions=1)
    totals_df = harvest.track_national_estimates(
        spark, data_dir, f"{tmp_path}/out", options
    )
    assert [row[-1] for row in collect_sorted(totals_df)] == [4000]
    assert count_stored_rows(tmp_path / "out") == 2
