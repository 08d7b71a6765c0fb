"""Tests for JSON feed parsing. All response bodies, including malformed ones, are synthetic."""

import json
import random

from cropclimate.analytics.feed_audits import detect_schema_drift
from cropclimate.operators import feeds
from tests.support import make_df, make_response, collect_sorted


def validate_bodies(spark, feed, *bodies, **options):
    rows = [make_response(i, body) for i, body in enumerate(bodies)]
    return feeds.judge_responses(
        make_df(spark, feed.landing_table, rows), feed, **options
    )


def is_array_of_objects(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return False
    return isinstance(parsed, list) and all(isinstance(item, dict) for item in parsed)


def generate_mutated_bodies():
    rng = random.Random(1)
    original = '[{"CHUVA": -1.5e1, "X": {"a": [1, null]}}, {"CD_ESTACAO": "A\\n"}, {}]'
    tokens = [*"[]{}\",:' \n\\0.", "null", "NaN", "[]", "{}", ",null]", ""]
    for _ in range(20_000):
        body = original
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(body) + 1)
            body = body[:pos] + rng.choice(tokens) + body[pos + rng.choice([0, 1, 4]) :]
        yield body
    yield from (original[:length] for length in range(len(original)))


def test_validation_matches_strict_json_parser(spark):
    bodies = [
        None,
        "null",
        "{}",
        "[[]]",
        "[][]",
        "[],[]",
        "[]]",
        "[],null]",
        " [ ]\n",
        '[""]',
    ]
    bodies += generate_mutated_bodies()
    for options in (
        {},
        {"record_type": feeds.EMPTY_STRUCT},
        {"record_type": "map<string,string>"},
    ):
        verdicts = collect_sorted(
            validate_bodies(spark, feeds.READINGS, *bodies, **options),
            "response_id",
            "verdict",
        )
        mismatches = [
            bodies[i]
            for i, actual in verdicts
            if (actual == "ok") != is_array_of_objects(bodies[i])
        ]
        assert not mismatches


def test_parses_station_records(spark):
    body = """[
        {"CD_ESTACAO": "A001", "DC_NOME": "BRAS\\u00cdLIA", "VL_LATITUDE": "-15,789444",
         "VL_ALTITUDE": 1160.0, "CD_DISTRITO": 5, "DT_FIM_OPERACAO": null, "OTHER": [1]},
        {"CD_ESTACAO": "old", "CD_ESTACAO": "B001", "dc_nome": "lower", "VL_LATITUDE": "N/A"}]"""
    df = feeds.parse_feed_records(
        validate_bodies(spark, feeds.STATIONS, body, []), feeds.STATIONS
    )
    columns = [
        "element_no",
        "cd_estacao",
        "dc_nome",
        "vl_latitude",
        "vl_altitude",
        "cd_distrito",
    ]
    assert collect_sorted(df, *columns) == [
        (1, "A001", "BRASÍLIA", -15.789444, 1160.0, "5"),
        (2, "B001", None, None, None, None),
    ]


def test_readings_with_null_rainfall_are_kept(spark):
    records = [
        {"CD_ESTACAO": "A001", "DT_MEDICAO": "2022-07-10", "CHUVA": "12.4"},
        {"CD_ESTACAO": "A001", "DT_MEDICAO": "2022-07-11", "CHUVA": None},
    ]
    df = feeds.to_raw_rows(
        validate_bodies(spark, feeds.READINGS, records), feeds.READINGS
    )
    assert collect_sorted(df.drop("loaded_at", "response_id")) == [
        ("A001", "2022-07-10", 12.4),
        ("A001", "2022-07-11", None),
    ]


def test_first_survey_record_is_always_dropped(spark):
    records = [
        {"V": "1", "D1C": "11"},
        {"V": "523000", "D1C": "35"},
        {"V": "-", "D1C": "51"},
    ]
    df = feeds.to_raw_rows(validate_bodies(spark, feeds.SURVEY, records), feeds.SURVEY)
    assert collect_sorted(df, "tabela", "uf_cod", "valor") == [
        ("1612", "35", 523000.0),
        ("1612", "51", None),
    ]


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    body = '[{"CHUVA": 1, "CHUVA": "1", "x": {"a": 1, "a": 2}}, {"CHUVA": 1e400, "x": [false]}]'
    drift = detect_schema_drift(
        {"reading": make_df(spark, "reading_responses", [make_response(1, body)])}
    )
    assert collect_sorted(
        drift, "json_key", "json_type", "record_count", "is_loaded"
    ) == [
        ("CHUVA", "number", 1, True),
        ("CHUVA", "string", 1, True),
        ("x", "array", 1, False),
        ("x", "object", 1, False),
    ]
