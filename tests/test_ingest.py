"""End-to-end tests for the ingestion jobs. The failed and malformed downloads are synthetic."""

import pytest

from cropclimate.errors import EmptyCatalogError, RejectedInputError
from cropclimate.plans import ingest, warehouse
from cropclimate.sources.folders import TableCatalog
from tests.support import (
    at,
    write_all_tables,
    make_response,
    stopped_before,
    collect_sorted,
    make_workbook,
)

SHEET = [["UF", "2023/24"], ["MT", "2"], ["GO", "3"]]
STATIONS = [
    {"CD_ESTACAO": code, "SG_ESTADO": "MT", "DT_INICIO_OPERACAO": "2024-01-01"}
    for code in "AB"
]
READING = {"CD_ESTACAO": "A", "DT_MEDICAO": "2024-02-01", "CHUVA": "1,5"}
LATER = at("2025-02-01")


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    return write_all_tables(
        tmp_path_factory.mktemp("landing"),
        crop_workbooks=[
            make_workbook(1, "Soja", SHEET, SHEET, SHEET),
            make_workbook(
                2, "Soja", content_type="text/html;charset=utf-8", fetched_at=LATER
            ),
            make_workbook(3, "Milho", SHEET[:2], SHEET[:2], SHEET[:2]),
        ],
        station_responses=[
            make_response(4, STATIONS),
            make_response(5, "[{", fetched_at=LATER),
        ],
        reading_responses=[
            make_response(6, [READING], cd_estacao="A"),
            make_response(7, [READING], cd_estacao="B", http_status=500),
            make_response(8, [READING], cd_estacao="unlisted"),
        ],
        survey_responses=[
            make_response(9, [{}, {"V": "1"}]),
            make_response(10, [{}, {}], tabela="9999"),
        ],
    )


def test_validation_quarantines_invalid_payloads_and_counts_verdicts(
    spark, landing, tmp_path
):
    ingest.validate_downloads(spark, landing, str(tmp_path))
    raw = TableCatalog(spark, tmp_path)
    rejected = raw.quarantine("station_responses").read()
    assert collect_sorted(rejected, "body", "verdict") == [("[{", "bad_json")]
    assert collect_sorted(
        raw.report("download_verdicts").read().filter("verdict != 'ok'")
    ) == [
        ("reading", "http_error", 1),
        ("station", "bad_json", 1),
        ("survey", "unknown_table", 1),
        ("workbook", "html", 1),
    ]


def test_workbook_load_overwrites_or_appends(spark, landing, tmp_path):
    counts = [
        ingest.load_crop_workbooks(spark, landing, str(tmp_path), append=append).count()
        for append in (False, True, False)
    ]
    raw = TableCatalog(spark, tmp_path)
    assert counts == [3, 6, 3]
    assert collect_sorted(raw.report("raw_crop_harvest").read()) == [
        ("Milho", 1),
        ("Soja", 2),
        (None, 3),
    ]
    rejected = raw.quarantine("crop_workbooks").read()
    assert collect_sorted(rejected, "workbook_id", "verdict") == [(2, "html")]


def test_append_to_plain_parquet_preserves_existing_rows(spark, landing, tmp_path):
    raw_dir = write_all_tables(tmp_path, raw_crop_harvest=[("Trigo", "2020/21", "RS")])
    stored = ingest.load_crop_workbooks(spark, landing, raw_dir, append=True)
    assert collect_sorted(stored, "workbook_id") == [(1,), (1,), (3,), (None,)]


def test_weather_load_reports_stations_without_history(spark, landing, tmp_path):
    readings = ingest.load_weather(spark, landing, str(tmp_path))
    raw = TableCatalog(spark, tmp_path)
    assert collect_sorted(readings.drop("loaded_at")) == [("A", "2024-02-01", 1.5)]
    assert collect_sorted(
        raw.report("stations_without_history").read(), "cd_estacao"
    ) == [("B",)]
    assert collect_sorted(
        raw.quarantine("reading_responses").read(), "response_id"
    ) == [(7,)]


def test_survey_load_reports_row_counts_per_table(spark, landing, tmp_path):
    ingest.load_farm_survey(spark, landing, str(tmp_path))
    assert collect_sorted(
        TableCatalog(spark, tmp_path).report("raw_ibge_pam").read()
    ) == [("1612", 1), (None, 1)]


@pytest.mark.parametrize(
    "load",
    [
        ingest.load_crop_workbooks,
        ingest.load_weather_stations,
        ingest.load_weather,
        ingest.load_farm_survey,
    ],
)
def test_strict_loads_fail_before_writing(spark, landing, tmp_path, load):
    with pytest.raises(RejectedInputError):
        load(spark, landing, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_empty_downloads_do_not_truncate_tables(spark, landing, tmp_path, caplog):
    raw = TableCatalog(spark, tmp_path / "raw")
    ingest.load_weather(spark, landing, raw.path)
    no_readings_dir = write_all_tables(
        tmp_path / "a", station_responses=[make_response(1, STATIONS[:1])]
    )
    assert ingest.load_weather(spark, no_readings_dir, raw.path).count() == 1
    assert "no readings" in caplog.text
    with pytest.raises(EmptyCatalogError):
        ingest.load_weather(
            spark,
            write_all_tables(tmp_path / "b", station_responses=[make_response(1, [])]),
            raw.path,
        )
    assert raw.read("raw_weather_station").count() == 1


def test_full_build_can_restart_after_interruption(spark, landing, tmp_path):
    with stopped_before("dim_crop"):
        warehouse.build_from_downloads(spark, landing, str(tmp_path))
    summary = warehouse.build_from_downloads(spark, landing, str(tmp_path))
    assert dict(collect_sorted(summary, "table_name", "row_count")) == {
        "raw_crop_harvest": 3,
        "raw_weather_station": 2,
        "raw_weather_measurement": 1,
        "raw_ibge_pam": 1,
        "stg_production": 3,
        "stg_climate_by_state": 1,
        "dim_state": 2,
        "dim_crop": 2,
        "dim_time": 1,
        "fct_annual_production": 3,
        "fct_annual_climate": 1,
    }
