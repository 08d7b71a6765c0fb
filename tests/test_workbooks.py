import json
from unittest import mock

import pandas as pd
import pytest

from cropclimate.operators import sheets
from cropclimate.plans import fetch, ingest
from cropclimate.sources.workbooks import decode_spreadsheet, scan_workbooks
from tests.support import make_df, collect_sorted, make_workbook


def make_workbook_bytes(*values: float) -> bytes:
    """Build a fake JSON workbook with one sheet per value, as Mato Grosso's 2023/24 estimate."""
    grids = ([[]] * 5 + [[None, "2023/24"], [], ["MT", str(value)]] for value in values)
    return json.dumps([("Sheet", grid) for grid in grids]).encode()


def test_unpivots_wide_sheet_to_long_format(spark):
    rows = [
        ("NORTE", "100", "120", "x"),
        ("SP", "50", "60", "x"),
        (" mg", "30", "-", "x"),
        (None,) * 4,
    ]
    wide_df = spark.createDataFrame(
        rows, ["REGIAO/UF", "2022/23", "2023/24 Previsão (¹)", "Obs."]
    )
    assert collect_sorted(sheets.unpivot_sheet(wide_df, "area")) == [
        ("MG", "2022/23", 30.0),
        ("MG", "2023/24", None),
        ("SP", "2022/23", 50.0),
        ("SP", "2023/24", 60.0),
    ]


def test_sheets_are_full_outer_joined_and_duplicate_keys_fan_out(spark):
    area = [["UF", "2023/24", "2023/24 Previsão"], ["MT", "1", "2"]]
    productivity = [["UF", "2022/23"], ["GO", "3"]]
    production = [["UF", "2023/24"], ["MT", "4"], ["MT"]]
    workbooks_df = make_df(
        spark,
        "crop_workbooks",
        [make_workbook(1, "Soja", area, productivity, production)],
    )
    assert collect_sorted(
        sheets.harvest_rows(workbooks_df), "uf", "safra", *sheets.SHEET_MEASURES
    ) == [
        ("GO", "2022/23", None, 3.0, None),
        ("MT", "2023/24", 1.0, None, 4.0),
        ("MT", "2023/24", 1.0, None, None),
        ("MT", "2023/24", 2.0, None, 4.0),
        ("MT", "2023/24", 2.0, None, None),
    ]


def test_files_are_landed_once_and_loaded(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/Milho Total.xlsx").write_bytes(make_workbook_bytes(1.5, 2000, 3))
    # Simulate two broken downloads: an HTML page and a truncated file.
    (tmp_path / "files/Soja.xls").write_bytes(b"<!DOCTYPE html>")
    (tmp_path / "files/Trigo.xlsx").write_bytes(make_workbook_bytes(1, 2, 3)[:100])
    for _ in range(2):
        directories = f"{tmp_path}/files", f"{tmp_path}/landing"
        validation_df = fetch.land_workbook_files(
            spark, *directories, decoder=json.loads
        )
    assert collect_sorted(validation_df, "verdict") == [
        ("bad_layout",),
        ("html",),
        ("ok",),
    ]
    loaded_df = ingest.load_crop_workbooks(
        spark, f"{tmp_path}/landing", f"{tmp_path}/raw"
    )
    assert collect_sorted(loaded_df)[0][:6] == (
        "Milho Total",
        "2023/24",
        "MT",
        1.5,
        2000.0,
        3.0,
    )


def test_manifest_maps_files_to_crop_names(spark, tmp_path):
    for name in ("a.xlsx", "b.xlsx", "notes.txt"):
        (tmp_path / name).write_bytes(make_workbook_bytes(1))
    manifest_df = spark.createDataFrame([("a.xlsx", "Soja")], ["file_name", "produto"])
    workbooks_df = scan_workbooks(spark, str(tmp_path), manifest_df, json.loads)
    assert collect_sorted(workbooks_df, "produto") == [("Soja",), ("b",)]


def test_empty_cells_become_null():
    mock_sheets = {"Área": pd.DataFrame([["MT", "12", "NaN", "", None]])}
    with mock.patch.object(pd, "read_excel", return_value=mock_sheets):
        assert decode_spreadsheet(b"") == [("Área", [["MT", "12", "NaN", None, None]])]


def test_decoder_import_error_propagates(spark, tmp_path):
    def failing_decoder(content):
        raise ImportError("no codec here")

    (tmp_path / "Soja.xls").write_bytes(make_workbook_bytes(1))
    with pytest.raises(Exception, match="no codec here"):
        scan_workbooks(spark, str(tmp_path), decoder=failing_decoder).collect()
