"""Tests for the fetch jobs, using a directory of mock responses served through file: URLs."""

import io
import json
import urllib.error
from datetime import UTC, datetime
from unittest import mock

import pytest

from cropclimate.plans import fetch, ingest
from cropclimate.sources import requests
from cropclimate.sources.folders import TableCatalog
from cropclimate.sources.web import Response, Service, http_get, send
from tests.support import write_all_tables, make_response, collect_sorted
from tests.test_workbooks import make_workbook_bytes

HISTORY_PATH = "/estacao/historico/2020-01-01/2024-12-31/"


@pytest.fixture
def service(tmp_path):
    return Service((tmp_path / "mirror").as_uri(), max_concurrency=2)


@pytest.fixture
def serve(tmp_path):
    def write_response(path, content):
        file = tmp_path / f"mirror{path}"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(
            content if isinstance(content, bytes) else json.dumps(content).encode()
        )

    return write_response


def test_request_paths(spark):
    assert collect_sorted(requests.build_catalog_requests(spark), "request_path") == [
        ("/estacoes/M",),
        ("/estacoes/T",),
    ]
    assert collect_sorted(requests.build_survey_requests(spark), "request_path") == [
        ("/t/1612/n3/all/v/109,216,214,112/p/all/c81/0",),
        ("/t/1613/n3/all/v/2313,216,214,112/p/all/c82/0",),
    ]
    with pytest.raises(KeyError):
        requests.build_survey_requests(spark, ["9999"])


def test_http_get_returns_failures_without_raising():
    error = urllib.error.HTTPError(
        "", 503, "", {"Content-Type": "text/html"}, io.BytesIO(b"busy")
    )
    with mock.patch(
        "urllib.request.urlopen", side_effect=[error, TimeoutError]
    ) as urlopen:
        responses = [
            http_get("http://example.org", {"Accept": "*/*"}, 7) for _ in range(2)
        ]
    assert responses == [Response(503, "text/html", b"busy"), Response()]
    assert urlopen.call_args.args[0].headers == {"Accept": "*/*"}
    assert urlopen.call_args.kwargs["timeout"] == 7


def test_concurrency_is_capped(spark, service):
    paths = spark.range(50).selectExpr("string(id) AS request_path")
    assert send(paths, service).rdd.getNumPartitions() == 2


def test_refetch_sends_only_pending_requests(spark, tmp_path, service, serve):
    def fetch_histories(**options):
        progress = fetch.fetch_sources(
            spark, f"{tmp_path}/landing", service, service, **options
        )
        return collect_sorted(
            progress.filter("feed = 'reading'"), "request_path", "attempts", "progress"
        )

    serve("/estacoes/T", [{"CD_ESTACAO": "A"}, {"CD_ESTACAO": "B 1"}])
    serve(f"{HISTORY_PATH}A", [{"CHUVA": "1"}])
    assert fetch_histories() == [
        (f"{HISTORY_PATH}A", 1, "done"),
        (f"{HISTORY_PATH}B 1", 1, "retry"),
    ]
    serve(f"{HISTORY_PATH}B 1", [{"CHUVA": "2"}])
    assert fetch_histories() == [
        (f"{HISTORY_PATH}A", 1, "done"),
        (f"{HISTORY_PATH}B 1", 2, "done"),
    ]
    serve(f"{HISTORY_PATH}A", [{"CHUVA": "3"}])
    fetch_histories(since=datetime.now(UTC))
    readings = ingest.load_weather(spark, f"{tmp_path}/landing", f"{tmp_path}/raw")
    assert collect_sorted(readings, "precip_mm") == [(2.0,), (3.0,)]


def test_resume_preserves_existing_responses(
    spark, tmp_path, service, serve, monkeypatch
):
    monkeypatch.setattr(fetch, "REQUESTS_PER_WAVE", 2)
    data_dir = write_all_tables(
        tmp_path / "data",
        raw_weather_station=list(zip("ABCDE")),
        reading_responses=[
            make_response(1, [], cd_estacao="A"),
            make_response(2, "[", cd_estacao="B"),
        ],
    )
    for code in "BCDE":
        serve(HISTORY_PATH + code, b"[ ]")
    initial_progress = fetch.resume_reading_fetch(
        spark, data_dir, data_dir, f"{tmp_path}/plan", service
    )
    assert collect_sorted(initial_progress, "progress") == [
        ("done",),
        ("new",),
        ("new",),
        ("new",),
        ("retry",),
    ]
    responses = TableCatalog(spark, data_dir).read("reading_responses")
    assert collect_sorted(responses, "cd_estacao", "body") == [
        ("A", "[]"),
        ("B", "["),
        *((c, "[ ]") for c in "BCDE"),
    ]
    assert responses.select("response_id").distinct().count() == 6


def test_valid_workbooks_are_not_downloaded_again(spark, tmp_path, service, serve):
    serve("/soja", make_workbook_bytes(1, 2, 3))
    serve("/milho", b"<!DOCTYPE html>")
    for _ in range(2):
        paths = {"Soja": "/soja", "Milho": "/milho"}
        verdicts = fetch.fetch_workbooks(
            spark, f"{tmp_path}/landing", service, paths, decoder=json.loads
        )
    assert collect_sorted(verdicts, "verdict") == [("html",), ("html",), ("ok",)]
