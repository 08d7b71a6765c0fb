"""Test the staging and gold layers against hand-computed results, and their refresh behavior."""

import os
from pathlib import Path

import pytest

from cropclimate.errors import (
    MissingTableError,
    ReconciliationError,
    RejectedInputError,
)
from cropclimate.operators import staging
from cropclimate.plans import incremental, warehouse
from cropclimate.plans.views import RawViews
from cropclimate.sources.folders import TableCatalog
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    make_df,
    write_rows,
    write_all_tables,
    stopped_before,
    collect_sorted,
)

HARVEST = [
    ("Milho 1ª Safra", "1999/00", " mt", 1.0, None, 3.0),
    ("Milho 2ª Safra", "1999/00", "MT", 2.0, None, 7.0),
    ("Milho", "2000/01", "MT", 2.0, None, 0.0),
    ("Milho", "2001/02", "MT", None, None, 12.0),
    ("Café (em grão)", "2023/2024", "ZZ", 0.0, None, 1.0),
    ("Soja", "s/d", "MT", 1.0, None, 1.0),
]
STATIONS = [
    dict(zip(staging.REQUIRED_COLUMNS["raw_weather_station"], row))
    for row in [
        ("A1", "mt", "T", "2000-05-13", "Ativa"),
        ("A2", "MT", "Automatica", "2000-01-01", "Operante"),
        ("A3", "MT", "M", None, "Ativa"),
        ("A4", " ", "M", "2000-01-01", "Ativa"),
        ("A5", "MT", "M", "1943-01-01", "Ativa"),
    ]
]
READINGS = [
    ("A1", "2000-07-10", 10.0),
    ("A1", "2000-07-11", 20.0),
    ("A1", "2000-07-12", None),
    ("A3", "2000-07-10", 60.0),
    ("A1", "2002-01-01", 5.0),
    ("A9", "2000-01-01", 110.0),
]
MATO_GROSSO = ("MT", "Mato Grosso", "Centro-Oeste")
UNKNOWN_STATE = ("ZZ", "Desconhecido", "Desconecido")


@pytest.fixture
def raw(tmp_path):
    return write_all_tables(
        tmp_path / "raw",
        raw_crop_harvest=make_arrow_table("raw_crop_harvest", HARVEST).drop(
            "produtividade_kg_ha"
        ),
        raw_weather_station=STATIONS,
        raw_weather_measurement=READINGS,
    )


@pytest.fixture
def layers(tmp_path):
    return f"{tmp_path}/staging", f"{tmp_path}/gold"


def test_full_refresh(spark, raw, layers):
    warehouse.full_refresh(spark, raw, *layers)
    staging_catalog, gold_catalog = (TableCatalog(spark, path) for path in layers)
    assert collect_sorted(gold_catalog.read("fct_annual_production")) == [
        (2000, 2000, *MATO_GROSSO, "milho", "Milho", 3000, 10000, 3.33, None),
        (2002, 2000, *MATO_GROSSO, "milho", "Milho", None, 12000, None, 2000),
        (2120, 2120, *UNKNOWN_STATE, "café", "Desconhecido", 0, 1000, None, None),
    ]
    assert collect_sorted(staging_catalog.read("stg_climate_by_state")) == [
        ("", 2000, 1, 0, 1, 1, None),
        ("MT", 1943, 1, 0, 1, 1, None),
        ("MT", 2000, 2, 1, 0, 1, 30.0),
    ]
    assert collect_sorted(gold_catalog.read("fct_annual_climate")) == [
        (2000, 2000, *MATO_GROSSO, 2, 1, 0, 1, 30.0)
    ]
    assert collect_sorted(
        staging_catalog.quarantine("raw_crop_harvest").read(), "safra", "reason"
    ) == [("s/d", "bad_season")]


def test_yoy_changes_sum_to_last_minus_first(spark, sample_dir):
    production_pdf = RawViews(spark, sample_dir).fact.toPandas().sort_values("year")
    totals = production_pdf.groupby(["state_code", "crop_name"]).agg(
        changes=("yoy_change", "sum"),
        first_ton=("production_ton", "first"),
        last_ton=("production_ton", "last"),
    )
    assert list(totals.changes) == pytest.approx(
        list(totals.last_ton - totals.first_ton)
    )


def test_station_labels_are_configurable(spark):
    stations_df = make_df(spark, "raw_weather_station", STATIONS[1:2])
    counts_df = staging.station_start_counts(
        stations_df, automatic="Automatica", active="Operante"
    )
    assert collect_sorted(counts_df) == [("MT", 2000, 1, 1, 0, 1)]


def test_invalid_input_fails_before_writing(spark, raw, layers, tmp_path):
    with pytest.raises(RejectedInputError, match="s/d"):
        warehouse.stage_production(spark, raw, layers[0], strict=True)
    with pytest.raises(MissingTableError, match="raw_weather_station"):
        warehouse.full_refresh(
            spark, write_rows(tmp_path / "half", "raw_crop_harvest", HARVEST), *layers
        )
    assert not (tmp_path / "staging").exists()


def write_late_harvest(tmp_path, season, loaded_at):
    write_rows(
        tmp_path / "raw",
        "raw_crop_harvest",
        [("Milho", season, "MT", 1.0, None, 5.0, at(loaded_at))],
    )


def test_integrity_check_reports_violations(spark, raw, layers, tmp_path):
    warehouse.full_refresh(spark, raw, *layers)
    write_late_harvest(tmp_path, "2000/01", "2025-01-01")
    warehouse.stage_production(spark, raw, layers[0])
    gold_catalog = TableCatalog(spark, layers[1])
    gold_catalog.table("dim_crop").replace(
        gold_catalog.read("dim_crop").replace("milho", "café")
    )
    with pytest.raises(ReconciliationError):
        warehouse.check_warehouse(spark, *layers, strict=True)
    assert collect_sorted(
        gold_catalog.report("integrity").read().where("violations > 0")
    ) == [
        ("dim_crop", "unique_key", 2, 1),
        ("fct_annual_production", "in_dim_crop", 3, 2),
        ("fct_annual_production", "matches_staging", 3, 1),
    ]


def test_production_refresh_reports_action_per_row(spark, raw, layers, tmp_path):
    def refresh():
        fact_df = incremental.refresh_production(spark, raw, *layers)
        assert_matches_sql(fact_df.drop("refresh_action"), "fct_annual_production", raw)
        return dict(collect_sorted(fact_df, "year", "refresh_action"))

    assert set(refresh().values()) == {"inserted"}
    write_late_harvest(tmp_path, "2000/01", "2024-07-01")
    assert refresh() == {
        2000: "untouched",
        2001: "inserted",
        2002: "shifted",
        2120: "untouched",
    }
    write_late_harvest(tmp_path, "1999/00", "2024-08-01")
    assert refresh() == {
        2000: "updated",
        2001: "shifted",
        2002: "untouched",
        2120: "untouched",
    }
    assert set(refresh().values()) == {"untouched"}


def test_production_refresh_rewrites_only_changed_decade_partitions(
    spark, raw, layers, tmp_path
):
    def refresh_and_list_files():
        return set(incremental.refresh_production(spark, raw, *layers).inputFiles())

    write_late_harvest(tmp_path, "1984/85", "2024-06-01")
    original_files = refresh_and_list_files()
    write_late_harvest(tmp_path, "1994/95", "2024-07-01")
    unchanged_partitions = {
        Path(file).parent.name for file in original_files & refresh_and_list_files()
    }
    assert unchanged_partitions == {"part=1980", "part=2120"}


def test_production_refresh_recovers_from_failure_at_each_step(
    spark, raw, layers, tmp_path
):
    with stopped_before("fct_annual_production"):
        incremental.refresh_production(spark, raw, *layers)
    incremental.refresh_production(spark, raw, *layers)
    failure_points = [
        "production_increment",
        "stg_production",
        "dim_time",
        "fct_annual_production",
    ]
    for n, table in enumerate(failure_points):
        write_late_harvest(tmp_path, f"200{n}/0{n + 1}", f"2025-01-0{n + 1}")
        with stopped_before(table):
            incremental.refresh_production(spark, raw, *layers)
    fact_df = incremental.refresh_production(spark, raw, *layers)
    assert_matches_sql(fact_df.drop("refresh_action"), "fct_annual_production", raw)
    assert_matches_sql(TableCatalog(spark, layers[1]).read("dim_time"), "dim_time", raw)
    assert (
        TableCatalog(spark, layers[0]).quarantine("raw_crop_harvest").read().count()
        == 1
    )


def test_incremental_and_full_refreshes_can_alternate(spark, raw, layers, tmp_path):
    incremental.refresh_production(spark, raw, *layers)
    write_late_harvest(tmp_path, "1999/00", "2025-01-01")
    warehouse.full_refresh(spark, raw, *layers)
    fact_df = incremental.refresh_production(spark, raw, *layers)
    assert_matches_sql(fact_df.drop("refresh_action"), "fct_annual_production", raw)


def test_late_arriving_station_includes_old_readings_without_rescan(
    spark, raw, layers, tmp_path
):
    incremental.refresh_climate(spark, raw, layers[0])
    late_loaded_at = at("2025-01-01")
    # Corrupt the old readings so a rescan would fail, preserving the file's size, mtime and footer.
    (old_file,) = (tmp_path / "raw/raw_weather_measurement.parquet").iterdir()
    file_stat = old_file.stat()
    content = old_file.read_bytes()
    old_file.write_bytes(content[:4] + bytes(60) + content[64:])
    os.utime(old_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    write_all_tables(
        tmp_path / "raw",
        raw_weather_station=[
            STATIONS[0] | {"cd_estacao": "A9", "loaded_at": late_loaded_at}
        ],
        raw_weather_measurement=[("A1", "2000-01-01", 0.0, late_loaded_at)],
    )
    with stopped_before("stg_climate_by_state"):
        incremental.refresh_climate(spark, raw, layers[0])
    for previous_values in [(2, 30.0), (3, 40.0)]:
        refreshed_df = incremental.refresh_climate(spark, raw, layers[0])
        assert collect_sorted(refreshed_df)[-1] == (
            "MT",
            2000,
            3,
            2,
            0,
            2,
            40.0,
            *previous_values,
        )
