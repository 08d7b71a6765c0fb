"""Test that stream output is independent of arrival order, batching and restarts."""

from pathlib import Path

import pytest

from cropclimate.errors import MissingTableError
from cropclimate.sources.folders import TableCatalog
from cropclimate.streaming import harvest, monitoring, rainfall, responses
from cropclimate.streaming.runner import Pace
from tests.awkward_data import TABLES
from tests.support import (
    assert_matches_sql,
    at,
    write_rows,
    make_response,
    stopped_before,
    collect_sorted,
)

READINGS_TABLE = "raw_weather_measurement"
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Stream name -> (job, source table, tables where a failure is injected before the write).
STREAMS = {
    "stream_reading_ingest": (
        responses.ingest_readings,
        "reading_responses",
        ["quarantine/streamed_readings", "out/streamed_readings"],
    ),
    "stream_station_changes": (
        responses.publish_station_changes,
        "station_responses",
        ["out/station_events", "station_sightings"],
    ),
    "stream_harvest_estimates": (
        harvest.track_national_estimates,
        "raw_crop_harvest",
        ["current_figures", "national_estimates"],
    ),
    "stream_state_rainfall": (
        rainfall.track_state_rainfall,
        READINGS_TABLE,
        ["state_readings", "out/state_daily_rainfall"],
    ),
    "stream_heavy_rain_alerts": (
        rainfall.raise_heavy_rain_alerts,
        READINGS_TABLE,
        ["alert_readings", "heavy_rain_alerts"],
    ),
    "stream_station_outages": (
        monitoring.detect_outages,
        READINGS_TABLE,
        ["active_spans", "station_outages"],
    ),
    "stream_late_readings": (
        monitoring.monitor_lateness,
        READINGS_TABLE,
        ["reading_lateness"] * 2,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_with_restarts_match_sql(spark, tmp_path, name):
    job, source, failure_points = STREAMS[name]
    data_dir = write_rows(
        tmp_path, "raw_weather_station", TABLES["raw_weather_station"]
    )
    batches = [TABLES[source][n::3] for n in range(3)]

    def run_stream():
        return job(spark, data_dir, f"{tmp_path}/out", ONE_FILE_PER_BATCH)

    write_rows(tmp_path, source, batches.pop())
    for table in failure_points:
        write_rows(tmp_path, source, batches.pop())
        with stopped_before(table):
            run_stream()
        assert_matches_sql(run_stream(), name, data_dir)
    assert_matches_sql(run_stream(), name, data_dir)


def test_missing_source_raises(spark, tmp_path):
    with pytest.raises(MissingTableError):
        monitoring.detect_outages(spark, f"{tmp_path}/mistyped", f"{tmp_path}/out")


def test_source_without_files_returns_empty_table(spark, tmp_path):
    (tmp_path / READINGS_TABLE).mkdir()
    assert monitoring.detect_outages(spark, str(tmp_path), f"{tmp_path}/out").isEmpty()
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("cropclimate-batch-*")
    )


def test_job_failure_stops_all_its_streams(spark, tmp_path):
    data_dir = write_rows(tmp_path, READINGS_TABLE, [("A", "2024-01-01", 1.0)])
    with stopped_before("reading_lateness"):
        monitoring.monitor_lateness(
            spark, data_dir, f"{tmp_path}/out", Pace(every_seconds=1)
        )
    assert not spark.streams.active


def test_quarantined_and_late_rows_are_written_once(spark, tmp_path):
    data_dir = write_rows(tmp_path, "raw_weather_station", [("A", "name", "MT")])
    write_rows(
        tmp_path,
        READINGS_TABLE,
        [("A", "2024-05-30", 1.0), ("A", "bad", 1.0), ("B", "2024-01-01", 1.0)],
    )
    for _ in range(2):
        rainfall.track_state_rainfall(spark, data_dir, f"{tmp_path}/out")
        monitoring.monitor_lateness(spark, data_dir, f"{tmp_path}/out")
    output_catalog = TableCatalog(spark, tmp_path / "out")
    assert collect_sorted(
        output_catalog.quarantine("state_daily_rainfall").read(), "reason"
    ) == [
        ("bad_date",),
        ("no_state",),
    ]
    assert collect_sorted(
        output_catalog.read("late_readings"), "cd_estacao", "delay_days"
    ) == [("B", 152)]


def test_outage_is_opened_closed_and_retracted(spark, tmp_path):
    def process_heartbeats(*heartbeats):
        write_rows(
            tmp_path,
            READINGS_TABLE,
            [(code, None, None, at(f"2024-01-{day}")) for code, day in heartbeats],
        )
        outages_df = monitoring.detect_outages(spark, str(tmp_path), f"{tmp_path}/out")
        return collect_sorted(outages_df, "resumed_at", "silent_hours")

    assert process_heartbeats(("A", "01"), (None, "11")) == [(None, 240.0)]
    assert process_heartbeats(("A", "12")) == [(at("2024-01-12"), 264.0)]
    assert process_heartbeats(("A", "09")) == []


def test_late_catalog_updates_event_timestamp(spark, tmp_path):
    def process_catalog(year, status):
        records = [{"CD_ESTACAO": "A", "CD_SITUACAO": status}]
        write_rows(
            tmp_path,
            "station_responses",
            [make_response(year, records, fetched_at=at(f"{year}-01-01"))],
        )
        events_df = responses.publish_station_changes(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return [
            (changed_at.year, kind)
            for changed_at, kind in collect_sorted(
                events_df, "changed_at", "event_kind"
            )
        ]

    assert process_catalog(2024, "Pane") == [(2024, "listed")]
    assert process_catalog(2020, "Ativa") == [(2020, "listed"), (2024, "changed")]
    assert process_catalog(2022, "Pane") == [(2020, "listed"), (2022, "changed")]
