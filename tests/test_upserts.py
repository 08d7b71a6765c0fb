"""Test that upserts are idempotent across interruptions and reruns."""

import pytest

from cropclimate.plans import ingest, upserts
from cropclimate.sources.folders import TableCatalog
from tests.support import (
    assert_matches_sql,
    at,
    write_rows,
    write_all_tables,
    make_response,
    stopped_before,
    collect_sorted,
    make_workbook,
)


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    return lambda job: job(spark, awkward_dir, awkward_dir, f"{tmp_path}/target")


@pytest.fixture
def target(spark, tmp_path):
    return TableCatalog(spark, tmp_path / "target")


def test_each_workbook_is_appended_once(run, awkward_dir):
    for table in ("target/raw_crop_harvest", "loaded_workbooks", "loaded_workbooks"):
        with stopped_before(table):
            run(upserts.append_new_workbooks)
    for _ in range(2):
        assert_matches_sql(
            run(upserts.append_new_workbooks), "harvest_append_load", awkward_dir
        )


def test_late_workbook_with_lower_id_is_appended(spark, tmp_path):
    sheets = [[["UF", "2023/24"], ["MT", "2"]]] * 3
    data_dir = write_all_tables(
        tmp_path, crop_workbooks=[make_workbook(5, "Soja", *sheets)]
    )
    before_df = upserts.append_new_workbooks(
        spark, data_dir, data_dir, f"{tmp_path}/target"
    )
    write_rows(tmp_path, "crop_workbooks", [make_workbook(1, "Soja", *sheets)])
    after_df = upserts.append_new_workbooks(
        spark, data_dir, data_dir, f"{tmp_path}/target"
    )
    assert collect_sorted(after_df, "workbook_id") == [(1,), (5,)]
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())


@pytest.mark.parametrize(
    "job, table, source",
    [
        (upserts.upsert_harvest, "current_harvest", "raw_crop_harvest"),
        (upserts.upsert_stations, "current_stations", "raw_weather_station"),
    ],
)
def test_upsert_is_idempotent(run, target, job, table, source):
    initial_rows = collect_sorted(run(job).drop("action"))
    with stopped_before(table):
        run(job)
    rerun_df = run(job)
    assert collect_sorted(rerun_df.drop("action")) == initial_rows
    assert rerun_df.filter("action = 'inserted'").isEmpty()
    assert not target.quarantine(f"stored_{source}").read().isEmpty()


def test_raw_layer_can_be_updated_in_place(spark, tmp_path):
    sheets = [[["UF", "2023/24"], ["MT", "2"]]] * 3
    record = {"CD_ESTACAO": "A", "DT_MEDICAO": "2024-01-01", "CHUVA": 1}
    refetch_metadata = {
        "cd_estacao": "A",
        "data_fim": "2024-01-07",
        "fetched_at": at("2025-02-01"),
    }
    landing_dir = write_all_tables(
        tmp_path / "landing",
        crop_workbooks=[
            make_workbook(1, "Soja", *sheets),
            make_workbook(2, "Soja", *sheets),
        ],
        station_responses=[make_response(1, [record])],
        reading_responses=[
            make_response(1, [record], cd_estacao="A"),
            make_response(2, [record | {"CHUVA": 2}], **refetch_metadata),
        ],
    )
    raw_dir = f"{tmp_path}/raw"
    ingest.load_crop_workbooks(spark, landing_dir, raw_dir)
    ingest.load_weather(spark, landing_dir, raw_dir)
    harvest_df = upserts.append_new_workbooks(spark, landing_dir, raw_dir, raw_dir)
    assert collect_sorted(harvest_df, "workbook_id") == [(1,), (2,)]
    assert collect_sorted(
        upserts.backfill_readings(spark, landing_dir, raw_dir, raw_dir), "precip_mm"
    ) == [(2.0,)]


def test_repeated_backfill_rewrites_no_files(run):
    assert set(run(upserts.backfill_readings).inputFiles()) == set(
        run(upserts.backfill_readings).inputFiles()
    )


def test_backfill_replaces_whole_days_in_affected_partitions_only(spark, tmp_path):
    existing_rows = [
        ("A", "2024-01-01", 1.0),
        ("A", "2024-01-01", 2.0),
        ("A", "2024-02-01", 3.0),
    ]
    data_dir = write_all_tables(tmp_path, raw_weather_measurement=existing_rows)

    def backfill():
        return upserts.backfill_readings(
            spark, data_dir, data_dir, f"{tmp_path}/target"
        )

    february_files = [file for file in backfill().inputFiles() if "=202402" in file]
    record = {"CD_ESTACAO": "A", "DT_MEDICAO": "2024-01-01", "CHUVA": 9}
    stale_response = make_response(
        2, [record | {"DT_MEDICAO": "2024-02-01"}], fetched_at=at("2024-03-01")
    )
    write_rows(
        tmp_path, "reading_responses", [make_response(1, [record]), stale_response]
    )
    with stopped_before("target/raw_weather_measurement"):
        backfill()
    assert (
        TableCatalog(spark, tmp_path / "target").read("raw_weather_measurement").count()
        == 3
    )
    merged_df = backfill()
    assert collect_sorted(merged_df, "precip_mm", "response_id") == [
        (3.0, None),
        (9.0, 1),
    ]
    assert february_files and set(february_files) < set(merged_df.inputFiles())


def test_survey_release_is_logged_exactly_once(spark, tmp_path):
    existing_row = (
        "1612",
        "51",
        "Mato Grosso",
        "214",
        "Quantidade",
        "2023",
        "1",
        "Soja",
        5.0,
    )
    record = {"D1C": "51", "D2C": "214", "D3C": "2023", "D4C": "1", "V": "X"}
    data_dir = write_all_tables(tmp_path, raw_ibge_pam=[existing_row])

    def upsert():
        changes_df = upserts.upsert_survey(
            spark, data_dir, data_dir, f"{tmp_path}/target"
        )
        return collect_sorted(changes_df, "old_valor", "new_valor", "change_kind")

    assert upsert() == []
    write_rows(tmp_path, "survey_responses", [make_response(1, [{}, record])])
    with stopped_before("current_survey"):
        upsert()
    assert [upsert(), upsert()] == [[(5.0, None, "withdrawn")], []]
    target = TableCatalog(spark, tmp_path / "target")
    assert target.read("survey_changes").count() == 1
    assert collect_sorted(target.read("current_survey"), "valor") == [(None,)]
