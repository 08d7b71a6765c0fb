from unittest import mock

import pytest

from cropclimate import cli
from cropclimate.plans import fetch
from cropclimate.sources.folders import TableCatalog
from cropclimate.sources.web import Service
from tests.support import write_all_tables, collect_sorted


@pytest.fixture
def raw(spark, tmp_path):
    harvest = [
        ("Soja", "2023/24", "MT", 1.0, None, 3.0),
        ("Soja", "s/d", "MT", 1.0, None, 3.0),
    ]
    return write_all_tables(tmp_path / "raw", raw_crop_harvest=harvest)


def test_query_prints_and_writes_results(spark, raw, tmp_path, capsys):
    assert (
        cli.main(["query", "dim_crop", "--data-dir", raw, "--out", f"{tmp_path}/crops"])
        == 0
    )
    assert "Soja" in capsys.readouterr().out
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/crops")) == [("soja", "Soja")]


def test_failed_job_logs_reason(raw, tmp_path, caplog):
    command = [
        "stage-production",
        "--raw-dir",
        raw,
        "--staging-dir",
        f"{tmp_path}/staging",
    ]
    assert cli.main([*command, "--strict"]) == 1
    assert "s/d" in caplog.text
    assert cli.main(command) == 0


def test_compaction_lists_unreferenced_directories(spark, tmp_path, capsys):
    table = TableCatalog(spark, tmp_path).table("numbers")
    command = ["compact-table", "--table-dir", table.path]
    assert cli.main(command) == 1
    table.append(spark.range(3))
    assert cli.main(command) == 0
    (unused_dir,) = table.unused_folders()
    assert unused_dir in capsys.readouterr().out


def test_cli_passes_options_to_service(spark, tmp_path):
    command = [
        "fetch-workbooks",
        "--landing-dir",
        str(tmp_path),
        "--crop-paths",
        "Soja=/soja",
    ]
    options = [
        "--publisher",
        "file:///none",
        "--max-concurrency",
        "2",
        "--header",
        "Accept: */*",
    ]
    with mock.patch.object(fetch, "send", wraps=fetch.send) as mock_send:
        assert cli.main(command + options) == 0
    assert mock_send.call_args.args[1] == Service(
        "file:///none", 2, headers={"Accept": "*/*"}
    )


def test_streaming_job_accepts_files_per_batch(spark, raw, tmp_path):
    dir_args = ["--raw-dir", raw, "--target-dir", str(tmp_path)]
    assert (
        cli.main(["track-national-estimates", *dir_args, "--files-per-batch", "1"]) == 0
    )
    assert collect_sorted(TableCatalog(spark, tmp_path).read("national_estimates")) == [
        (2024, "soja", 1, 1, 3000)
    ]
