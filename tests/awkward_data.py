"""Small synthetic tables with deliberate nulls, NaNs, ties, duplicates and boundary values."""

import math
import itertools
import random
from datetime import date, timedelta

from tests.support import at, make_response, make_workbook

_random = random.Random(7)
_pick = _random.choice

_NOT_FINITE = [None, math.nan, math.inf, -math.inf]
_LOAD_TIMES = [
    at(text)
    for text in (
        "1969-12-31T23:30:00",
        "2023-12-31T23:59:59.999999",
        "2024-01-01T00:00:00",
        "2024-01-01T00:20:00",
        "2024-09-30T23:59:59",
        "2024-10-01T00:00:00",
        "2025-01-01T00:00:00",
    )
]
_STATES = ["MT", "GO", "SP", "PR", "BA", "RS"]
_EDGE_CASE_STATES = [
    None,
    "",
    " ",
    " mt",
    "\xa0go\t",
    "Mato Grosso",
    "SÃO PAULO",
    "Sao Paulo",
    "ZZ",
]
_CROPS = ["Milho 1ª Safra", "Milho 2ª Safra", "Soja (em grão)", "Café (em grão)"]
_EDGE_CASE_CROPS = [
    None,
    "",
    "(x)",
    " Milho",
    "(novo) Milho",
    "Canapu",
    "Algodao",
    "Uva (a\nb)",
    "Cafe",
]
_EDGE_CASE_SEASONS = [
    None,
    "",
    "2023",
    "2023/2024",
    "2023-24",
    " 2023/24",
    "s/d",
    "1999/00",
    "2023/23",
]
_CODES = [f"S{n}" for n in range(14)]


def _maybe_corrupt(value, edge_cases: list, probability: float = 0.15):
    return _pick(edge_cases) if _random.random() < probability else value


def _with_duplicates(rows: list) -> list:
    rows = rows + _random.choices(rows, k=len(rows) // 10)
    _random.shuffle(rows)
    return rows


def _generate_harvest() -> list[tuple]:
    return _with_duplicates(
        [
            (
                _maybe_corrupt(crop, _EDGE_CASE_CROPS),
                _maybe_corrupt(f"{year}/{(year + 1) % 100:02d}", _EDGE_CASE_SEASONS),
                _maybe_corrupt(state, _EDGE_CASE_STATES),
                _maybe_corrupt(_pick([1.0, 2.0, 200.0]), [0.0, -1.0, *_NOT_FINITE]),
                _maybe_corrupt(2000.0, [0.0, 2.0, *_NOT_FINITE]),
                _maybe_corrupt(_pick([2.0, 4.0, 201.0]), [0.0, -1.0, *_NOT_FINITE]),
                _pick(_LOAD_TIMES),
            )
            for crop in _CROPS
            for state in _STATES
            for year in range(2008, 2025)
            for _ in range(_pick([0, 1, 1, 1, 4]))
        ]
    )


def _generate_stations() -> list[dict]:
    coords = [(-15 + n * 0.002, -56.0) for n in range(5)] + [
        (-15.4, -56.3),
        (-22.0, -47.0),
    ]
    edge_case_coords = [
        (0.0, 0.0),
        (None, 5.0),
        (math.nan, 1.0),
        (91.0, 0.0),
        (0.0, 9.0),
    ]
    boundary_coords = [(90.0, 0.0), (89.9, 170.0), (10.0, 180.0), (10.0, -179.999)]
    dates = ["2020-03-01", "2021-12-31T21:00", "2023-01-01", "2024-02-29", "1943-01-01"]
    edge_case_dates = [
        None,
        "",
        "99",
        "01/02/2020",
        "2021-02-30",
        "1899-12-31",
        "2020-1-1",
        "+202-01-01",
    ]
    rows = []
    for code in _CODES[:-2] + [f"T{n}" for n in range(40)] + [None, "", "s1", "É"]:
        for _ in range(_pick([1, 1, 3])):
            latitude, longitude = _maybe_corrupt(
                _pick(coords), edge_case_coords + boundary_coords, 0.3
            )
            rows.append(
                {
                    "cd_estacao": code,
                    "dc_nome": _pick([None, "A", "Á", "a"]),
                    "sg_estado": _maybe_corrupt(
                        _pick(_STATES[:2]), _EDGE_CASE_STATES, 0.25
                    ),
                    "tp_estacao": _pick(
                        ["T", "M", " automatica", "Convencional", None, "X"]
                    ),
                    "vl_latitude": latitude,
                    "vl_longitude": longitude,
                    "vl_altitude": _maybe_corrupt(_pick([100.0, 900.0]), _NOT_FINITE),
                    "dt_inicio_operacao": _maybe_corrupt(_pick(dates), edge_case_dates),
                    "dt_fim_operacao": _maybe_corrupt(
                        None, dates + edge_case_dates, 0.5
                    ),
                    "cd_situacao": _pick(["Ativa", " OPERANTE", "Pane", None]),
                    "loaded_at": _pick(_LOAD_TIMES[-3:]),
                }
            )
    return _with_duplicates(rows)


def _generate_readings() -> list[tuple]:
    edge_case_amounts = [-0.1, 500.0, 500.001, 0.0004, 0.9996, *_NOT_FINITE]
    edge_case_dates = [
        None,
        "",
        "2023-02-29",
        "01/03/2023",
        "2100-01-01",
        "2023-3-1",
        " 2023-03-01",
    ]
    rows = []
    for code in [*_CODES, None, ""]:
        day, amount = date(2020, 9, 1), 0.0
        gap_probability = _pick([0.0, 0.01, 0.01, 0.3])
        while day < date(2024, 4, 1):
            if _random.random() < 0.2:
                amount = (
                    0.0
                    if code == "S3"
                    else _pick([0.0, 0.0, 0.1, 1.0, 6.7, 20.0, 33.4, 50.0])
                )
            for hour in range(_pick([1, 1, 1, 1, 2])):
                delay = timedelta(
                    days=_maybe_corrupt(0, [-1, 7, 8, 400], 0.03), hours=hour
                )
                date_str = _maybe_corrupt(
                    day.isoformat(), [f"{day}T10:00", *edge_case_dates], 0.02
                )
                value = _maybe_corrupt(amount, edge_case_amounts, 0.02)
                rows.append((code, date_str, value, at(day.isoformat()) + delay))
            day += timedelta(
                days=_maybe_corrupt(1, [2, 2, 3, 8, 9, 30, 95], gap_probability)
            )
    return _with_duplicates(rows)


def _generate_survey_row() -> tuple:
    variable, unit = _pick(
        [
            ("109", "Hectares"),
            ("2313", "Hectares"),
            ("216", "Hectares"),
            ("214", "Toneladas"),
        ]
    )
    crop_names = [
        "Soja (em grão)",
        "Cafe",
        "Cafés",
        "café",
        "algodao",
        "Uva",
        *_EDGE_CASE_CROPS,
    ]
    return (
        _pick(["1612", "1613"]),
        _maybe_corrupt(_pick(["51", "52"]), [None]),
        _maybe_corrupt(_pick(["Mato Grosso", "Goiás"]), _EDGE_CASE_STATES),
        _maybe_corrupt(variable, [None, "112", "999"]),
        "variable",
        _maybe_corrupt(
            str(_random.randrange(2016, 2024)), [None, "Ano", "2020\n", "20201"]
        ),
        _maybe_corrupt(_pick(["1", "2", "3"]), [None]),
        _pick(crop_names),
        _maybe_corrupt(
            _pick([1800.0, 2000.0, 2200.0, 4000.0]), [0.0, -5.0, *_NOT_FINITE]
        ),
        _maybe_corrupt(unit, [None, "Mil frutos", "Quilogramas por Hectare"]),
        _pick(_LOAD_TIMES[-3:]),
    )


def _generate_responses(count: int, record_factory, **request_params) -> list[dict]:
    malformed_bodies = [
        None,
        "",
        "<html>",
        '{"error": 1}',
        '["none"]',
        '[{"V": 1}',
        "[null]",
        "[] x",
    ]
    fetch_times = _LOAD_TIMES + [at("2022-05-01T00:00:00"), at("2022-05-01T00:00:01")]
    return [
        make_response(
            n,
            _maybe_corrupt(
                [record_factory() for _ in range(_pick([0, 1, 5, 30]))],
                malformed_bodies,
            ),
            http_status=_maybe_corrupt(200, [None, 199, 204, 299, 300, 500]),
            fetched_at=_pick(fetch_times),
            **{column: _pick(values) for column, values in request_params.items()},
        )
        for n in range(count)
    ]


def _generate_station_record() -> dict:
    return {
        "CD_ESTACAO": _pick([*_CODES, None, "NEW"]),
        "SG_ESTADO": _maybe_corrupt("MT", _EDGE_CASE_STATES, 0.1),
        "VL_LATITUDE": _maybe_corrupt(
            "-15,5", [-15.5, None, "N/A", "1.234,5", "1d", " -15.5\xa0"]
        ),
        "DT_INICIO_OPERACAO": "2023-01-01",
        "CD_SITUACAO": _maybe_corrupt("Ativa", ["Pane", None], 0.3),
        _pick(["CD_DISTRITO", "cd_distrito"]): _pick([7, "7", None]),
        "EXTRA": _pick([True, [1], {"CD_ESTACAO": "nested"}]),
    }


_HOURS = itertools.cycle(
    ["0000", "0600", "1201", "1800", "2359", "2400", 1200, "900", None]
)


def _generate_reading_record() -> dict:
    return {
        "HR_MEDICAO": next(_HOURS),
        "CD_ESTACAO": _pick([*_CODES[:3], None]),
        "DT_MEDICAO": _maybe_corrupt(
            f"2023-03-0{_pick('123456')}", [None, "", "2019-01-01"]
        ),
        _maybe_corrupt("CHUVA", ["chuva"]): _pick(
            [0, 1.5, "2,5", ",6", "NaN", None, "-1e1"]
        ),
    }


def _generate_survey_record() -> dict:
    keys = ["D1C", "D1N", "D2C", "D2N", "D3C", "D4C", "D4N", "V", "MN"]
    return dict(zip(keys, _generate_survey_row()[1:])) | {
        "V": _pick([2000, "2000", "7,5", "-", "X"])
    }


def _generate_workbooks() -> list[dict]:
    def make_sheet() -> list:
        seasons = [
            "2021/22",
            "2022/23",
            "2022/23 Previsão",
            "x2023/20245",
            "Notes",
            None,
        ]
        labels = [
            "MT",
            " mt",
            "GO",
            "SP\xa0",
            "CENTRO-OESTE",
            " Sul",
            "TOTAL",
            "Fonte",
            None,
        ]
        cells = ["1", "2.5", " 3 ", "1e1", "0.5", "1,5", "NaN", "-", None]
        rows = [
            [label, *_random.choices(cells, k=_pick([2, 5, 7]))]
            for label in _random.choices(labels, k=9)
        ]
        return [["2000/01", *_random.choices(seasons, k=5)], *rows, [], None]

    workbooks = [
        make_workbook(
            n,
            _pick(_CROPS),
            make_sheet(),
            make_sheet(),
            make_sheet(),
            fetched_at=_pick(_LOAD_TIMES[-3:]),
        )
        for n in range(12)
    ]
    latest_fetch = {"fetched_at": at("2030-01-01")}
    return workbooks + [
        make_workbook(20, "Trigo", [None], [[]], make_sheet(), make_sheet()),
        make_workbook(21, _CROPS[0], make_sheet(), make_sheet(), **latest_fetch),
        make_workbook(22, _CROPS[0], make_sheet(), [], make_sheet(), **latest_fetch),
        make_workbook(
            23,
            _CROPS[0],
            make_sheet(),
            make_sheet(),
            make_sheet(),
            content_type="text/html",
            **latest_fetch,
        ),
        make_workbook(
            24,
            _CROPS[0],
            make_sheet(),
            make_sheet(),
            make_sheet(),
            leading_bytes=b"<!DOCTYPE",
            **latest_fetch,
        ),
        make_workbook(25, _CROPS[0], sheets=None, http_status=None, **latest_fetch),
        make_workbook(26, _CROPS[0], sheets=[None, None, None], **latest_fetch),
    ]


TABLES = {
    "raw_crop_harvest": _generate_harvest(),
    "raw_weather_station": _generate_stations(),
    "raw_weather_measurement": _generate_readings(),
    "raw_ibge_pam": _with_duplicates([_generate_survey_row() for _ in range(1200)]),
    "crop_workbooks": _generate_workbooks(),
    "station_responses": _generate_responses(
        60, _generate_station_record, station_type="TM", page_token="abc"
    ),
    "reading_responses": _generate_responses(
        60,
        _generate_reading_record,
        cd_estacao=["S0", "S1", "S2", "T1"],
        data_fim=["2024-12-31", "2021"],
    ),
    "survey_responses": _generate_responses(
        40,
        _generate_survey_record,
        tabela=["1612", "1613", "9999"],
        page_token="abcdef",
    ),
}
