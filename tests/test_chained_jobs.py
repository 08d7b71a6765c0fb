"""Test jobs run sequentially against the same warehouse. The invalid downloads are synthetic."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from cropclimate import cli
from cropclimate.errors import (
    RunValidationError,
    RejectedInputError,
    SchemaMismatchError,
)
from cropclimate.operators import staging
from cropclimate.plans import (
    incremental,
    ingest,
    publishing,
    updates,
    upserts,
    warehouse,
)
from cropclimate.plans.views import RawViews
from cropclimate.sources.folders import TableCatalog
from cropclimate.streaming import harvest
from tests.support import (
    make_arrow_table,
    at,
    write_rows,
    write_all_tables,
    make_response,
    collect_sorted,
    make_workbook,
)

SHEET = [["UF", "2023/24"], ["MT", "2"], ["GO", "3"]]
STATION_RECORD = {
    "cd_estacao": "A",
    "sg_estado": "MT",
    "dt_inicio_operacao": "2024-01-01",
}
RAW = {
    "raw_crop_harvest": [
        ("Soja", "2023/24", "MT", 1.0, None, 5.0, at("2025-06-01")),
        ("Soja", "s/d", "MT", 1.0, None, 5.0),
    ],
    "raw_weather_station": [
        STATION_RECORD | {"tp_estacao": "Automatica", "cd_situacao": "Operante"}
    ],
    "raw_weather_measurement": [("A", "2024-01-01", 10.0), ("A", "2024-02-01", 20.0)],
}


def make_refetch_response(
    response_id: int, precip_mm: float, fetched_at: str = "2025-01-01"
) -> dict:
    reading = {"CD_ESTACAO": "A", "DT_MEDICAO": "2024-02-01", "CHUVA": precip_mm}
    return make_response(
        response_id, [reading], cd_estacao="A", fetched_at=at(fetched_at)
    )


@pytest.fixture
def landing(tmp_path):
    return write_all_tables(
        tmp_path / "landing",
        crop_workbooks=[make_workbook(1, "Soja", SHEET, SHEET, SHEET)],
        station_responses=[
            make_response(
                2, [{key.upper(): value for key, value in STATION_RECORD.items()}]
            )
        ],
        reading_responses=[
            make_refetch_response(3, 2.0),
            make_response(4, "[{", cd_estacao="A"),
        ],
        survey_responses=[make_response(5, [{}, {"V": "1"}])],
    )


@pytest.fixture
def dirs(tmp_path):
    return (
        write_all_tables(tmp_path / "raw", **RAW),
        f"{tmp_path}/staging",
        f"{tmp_path}/gold",
    )


def test_refresh_includes_appended_rows_regardless_of_load_time(
    spark, landing, dirs, tmp_path
):
    def refresh_production_by_state():
        fact_df = incremental.refresh_production(spark, *dirs)
        rebuilt_df = RawViews(spark, dirs[0]).fact
        assert collect_sorted(fact_df, *rebuilt_df.columns) == collect_sorted(
            rebuilt_df
        )
        return dict(collect_sorted(fact_df, "state_code", "production_ton"))

    assert refresh_production_by_state() == {"MT": 5_000}
    late_rows = [
        ("Soja", "2023/24", "MT", 1.0, None, 1.0, at(f"{y}-06-01"))
        for y in (2020, 2025)
    ]
    write_rows(tmp_path / "raw", "raw_crop_harvest", late_rows)
    assert refresh_production_by_state() == {"MT": 7_000}
    upserts.append_new_workbooks(spark, landing, dirs[0], dirs[0])
    assert refresh_production_by_state() == {"MT": 9_000, "GO": 3_000}
    write_rows(
        tmp_path / "landing",
        "crop_workbooks",
        [make_workbook(9, "Soja", SHEET, SHEET, SHEET)],
    )
    upserts.append_new_workbooks(spark, landing, dirs[0], dirs[0])
    assert refresh_production_by_state() == {"MT": 11_000, "GO": 6_000}


def test_climate_refresh_reflects_backfills(spark, landing, dirs, tmp_path):
    def refresh_avg_precip():
        return incremental.refresh_climate(spark, *dirs[:2]).first().avg_precip_mm

    assert refresh_avg_precip() == 15
    upserts.backfill_readings(spark, landing, dirs[0], dirs[0])
    assert refresh_avg_precip() == 6
    write_rows(
        tmp_path / "landing",
        "reading_responses",
        [make_refetch_response(6, 4.0, "2025-02-01")],
    )
    upserts.backfill_readings(spark, landing, dirs[0], dirs[0])
    assert refresh_avg_precip() == refresh_avg_precip() == 7


@pytest.mark.parametrize(
    "job, layers, table",
    [
        (warehouse.stage_production, 2, "raw_crop_harvest"),
        (incremental.refresh_production, 3, "raw_crop_harvest"),
        (warehouse.stage_climate, 2, "raw_weather_station"),
        (incremental.refresh_climate, 2, "raw_weather_measurement"),
    ],
)
def test_staging_fails_on_missing_column(spark, tmp_path, job, layers, table):
    incomplete_table = make_arrow_table(table, RAW[table]).drop(
        staging.REQUIRED_COLUMNS[table][-1]
    )
    raw_dir = write_all_tables(tmp_path / "raw", **RAW | {table: incomplete_table})
    with pytest.raises(SchemaMismatchError):
        job(spark, *(raw_dir, f"{tmp_path}/staging", f"{tmp_path}/gold")[:layers])
    assert not (tmp_path / "staging").exists()


@pytest.mark.parametrize("load", [ingest.load_crop_workbooks, ingest.load_farm_survey])
def test_preserves_existing_table_when_all_downloads_fail(
    spark, landing, tmp_path, load
):
    failed_dir = write_all_tables(
        tmp_path / "failed",
        crop_workbooks=[make_workbook(1, "Soja", http_status=503)],
        survey_responses=[make_response(2, None, http_status=503)],
    )
    assert load(spark, failed_dir, f"{tmp_path}/raw").isEmpty()
    loaded_rows = collect_sorted(load(spark, landing, f"{tmp_path}/raw"))
    assert (
        loaded_rows
        and collect_sorted(load(spark, failed_dir, f"{tmp_path}/raw")) == loaded_rows
    )


def test_strict_mode_reports_errors_without_overwriting_tables(
    spark, landing, dirs, tmp_path
):
    raw_catalog = TableCatalog(spark, dirs[0])
    with pytest.raises(RunValidationError, match="1 faults"):
        warehouse.full_refresh(spark, *dirs, strict=True)
    with pytest.raises(RunValidationError):
        warehouse.build_from_downloads(spark, landing, str(tmp_path), strict=True)
    with pytest.raises(RejectedInputError):
        ingest.load_weather(spark, landing, raw_catalog.path, strict=True)
    assert collect_sorted(raw_catalog.report("faults").read()) == [
        ("reading", 4, "bad_json")
    ]
    assert not list(tmp_path.glob("*/*/_versions"))
    ingest.copy_usable_downloads(spark, landing, f"{tmp_path}/usable")
    summary_df = warehouse.build_from_downloads(
        spark, f"{tmp_path}/usable", str(tmp_path), True
    )
    assert summary_df.filter("row_count > 0").count() == 11


def test_cli_passes_station_labels_to_jobs(spark, dirs):
    dir_args = ["--raw-dir", dirs[0], "--staging-dir", dirs[1]]
    for job in ("stage-climate", "refresh-climate"):
        assert (
            cli.main(
                [job, *dir_args, "--labels", "automatic=Automatica,active=Operante"]
            )
            == 0
        )
        climate_df = TableCatalog(spark, dirs[1]).read("stg_climate_by_state")
        assert collect_sorted(climate_df) == [("MT", 2024, 1, 1, 0, 1, 15.0)]


def test_update_reports_fact_values_before_and_after(spark, landing, dirs, tmp_path):
    warehouse.full_refresh(spark, *dirs)
    assert collect_sorted(updates.update_warehouse(spark, landing, str(tmp_path))) == [
        ("climate", 2024, "MT", None, "kept", None, None, None, None, 1, 1, 15.0, 6.0),
        ("production", 2024, "GO", "soja", "added", None, 3_000, *[None] * 6),
        ("production", 2024, "MT", "soja", "kept", 5_000, 7_000, *[None] * 6),
    ]
    rerun_rows = collect_sorted(updates.update_warehouse(spark, landing, str(tmp_path)))
    assert all(row[5::2] == row[6::2] for row in rerun_rows)


def test_published_tables_are_plain_parquet_and_survive_failed_republish(
    spark, dirs, tmp_path
):
    def refresh_and_publish():
        warehouse.full_refresh(spark, *dirs)
        return publishing.publish_warehouse(spark, str(tmp_path), f"{tmp_path}/public")

    def read_published_production():
        by_name = collect_sorted(spark.sql("SELECT * FROM gold.fct_annual_production"))
        by_path = collect_sorted(
            spark.read.parquet(f"{tmp_path}/public/gold/fct_annual_production")
        )
        assert by_name == by_path
        return [row[8] for row in by_name]

    manifest = collect_sorted(
        refresh_and_publish().filter(
            "table_name = 'raw_crop_harvest' AND column_no IN (2, 5, 7)"
        )
    )
    assert [row[2:] for row in manifest] == [
        ("loaded_at", 7, "timestamp", 2, 0, None),
        ("produtividade_kg_ha", 5, "double", 2, 2, 0.0),
        ("safra", 2, "string", 2, 0, 10.0),
    ]
    write_rows(tmp_path / "raw", "raw_crop_harvest", RAW["raw_crop_harvest"])
    with mock.patch.object(
        DataFrameWriter, "parquet", side_effect=OSError
    ), pytest.raises(OSError):
        publishing.publish_warehouse(spark, str(tmp_path), f"{tmp_path}/public")
    assert read_published_production() == [5_000]
    refresh_and_publish()
    assert read_published_production() == [10_000]


def test_stream_reads_raw_table_appends_and_fails_on_overwrite(
    spark, landing, tmp_path
):
    raw_dir = f"{tmp_path}/raw"

    def refresh_estimates():
        totals_df = harvest.track_national_estimates(spark, raw_dir, f"{tmp_path}/out")
        return dict(collect_sorted(totals_df, "crop_name", "production_ton"))

    ingest.load_crop_workbooks(spark, landing, raw_dir)
    assert refresh_estimates() == {"soja": 5_000}
    write_rows(
        tmp_path / "landing",
        "crop_workbooks",
        [make_workbook(9, "Milho", SHEET, SHEET, SHEET[:2])],
    )
    upserts.append_new_workbooks(spark, landing, raw_dir, raw_dir)
    assert refresh_estimates() == {"soja": 5_000, "milho": 2_000}
    ingest.load_crop_workbooks(spark, landing, raw_dir)
    with pytest.raises(Exception, match="was replaced"):
        refresh_estimates()
