"""Test analytics boundary cases against manually calculated results."""

from datetime import date, timedelta

import pytest

from cropclimate.queries.catalog import QUERIES
from tests.support import (
    at,
    write_all_tables,
    make_response,
    collect_sorted,
    make_workbook,
)


def make_daily_readings(
    start_date: str, amounts, station_code: str = "A"
) -> list[tuple]:
    """Build readings for consecutive days, skipping days whose amount is None."""
    dates = (date.fromisoformat(start_date) + timedelta(n) for n in range(len(amounts)))
    return [
        (station_code, str(day), float(mm))
        for day, mm in zip(dates, amounts)
        if mm is not None
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, readings=(), **tables):
        data_dir = write_all_tables(
            tmp_path, raw_weather_measurement=readings, **tables
        )
        return collect_sorted(QUERIES[name](spark, data_dir))

    return run_query


def test_dry_spells_require_ten_consecutive_days(run):
    readings = make_daily_readings(
        "2024-03-25", [0.999] * 10 + [1] + [0] * 9 + [None] + [0] * 11
    )
    assert run("dry_spells", readings) == [
        ("A", date(2024, 3, 25), date(2024, 4, 3), 10, 7, True),
        ("A", date(2024, 4, 15), date(2024, 4, 25), 11, 0, False),
    ]


def test_rolling_windows_use_calendar_days(run):
    readings = make_daily_readings(
        "2023-12-28", [0.5, 10, None, None, None, None, None, 0.25, 0]
    )
    assert [row[2:] for row in run("rolling_rainfall", readings)] == [
        (0.5, 0.5, 0.5, 1, 1, 1, None),
        (10.5, 10.5, 10.5, 2, 2, 2, 0),
        (10.25, 10.75, 10.75, 2, 3, 3, 6),
        (0.25, 10.75, 10.75, 2, 4, 4, 7),
    ]


def test_false_onset_requires_ten_dry_days(run):
    readings = make_daily_readings(
        "2023-09-01", [20] + [0] * 10 + [10, 5, 5] + [0] * 9 + [1] * 77
    )
    short_series = make_daily_readings("2023-09-01", [20] * 99, "B")
    actual = run("rainy_season_onset", readings + short_series)
    assert actual == [("A", 2023, 100, date(2023, 9, 12), 1)]


def test_soil_water_carries_over_gaps_and_months(run):
    readings = make_daily_readings("2024-01-01", [10] + [0] * 25) + make_daily_readings(
        "2024-03-01", [1, 9]
    )
    assert run("soil_water_balance", readings) == [
        ("A", date(2024, 1, 1), 26, 0, 6, 0, 0),
        ("A", date(2024, 3, 1), 2, 3, 0, 1, 5),
    ]


def test_rainfall_extreme_indices(run):
    readings = make_daily_readings("2024-01-01", [1] * 18 + [0.9, 20, None, 50])
    actual = run("rainfall_extreme_indices", readings)
    assert actual == [
        ("A", 2024, 21, 20, 2, 50, date(2024, 1, 22), pytest.approx(23.9), 18, 50)
    ]


def test_storms_connect_diagonal_cells_on_consecutive_days(run):
    locations = {"A": (-15.1, -50.1), "B": (-14.9, -49.9), "C": (-13.9, -49.9)}
    stations = [
        (code, "name", "MT", "T", *coords) for code, coords in locations.items()
    ]
    rainfall = {"A": [50, 49.9], "B": [0, 70], "C": [0, 60]}
    readings = [
        row
        for code, mm in rainfall.items()
        for row in make_daily_readings("2024-01-01", mm, code)
    ]
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
    assert run("storm_footprints", readings, raw_weather_station=stations) == [
        ("B", day2, 70, day1, day2, 2, 2),
        ("C", day2, 60, day2, day2, 1, 1),
    ]


def test_missing_days_do_not_increase_sowing_risk(run):
    complete = make_daily_readings("2023-01-01", [2] * 120)
    incomplete = [
        ("B", day, mm)
        for _, day, mm in complete
        if day[-2:] not in ("01", "02", "11", "12")
    ]
    stations = [("A", "name", "MT"), ("B", "name", "GO")]
    # Of the 480 mm water requirement, soil storage supplies 25 mm and rainfall 240 mm.
    assert run(
        "sowing_date_risk", complete + incomplete, raw_weather_station=stations
    ) == [(state, 1, 1, pytest.approx(265 / 480), 1) for state in ("GO", "MT")]


def test_rain_events_span_six_hour_gaps_and_midnight(run):
    def make_records(*readings):
        keys = ("DT_MEDICAO", "HR_MEDICAO", "CHUVA")
        return [dict(zip(keys, values), CD_ESTACAO="A") for values in readings]

    initial = make_records(
        ("2024-01-01", "2000", 0), ("2024-01-01", "2200", 9), ("2024-01-02", "0400", 3)
    )
    updates = make_records(
        ("2024-01-01", "2200", 4), ("2024-01-02", 1000, 9), ("2024-01-03", "0401", 5)
    )
    responses = [
        make_response(n, body, cd_estacao="A")
        for n, body in enumerate([initial, updates])
    ]
    assert run("subdaily_rain_events", reading_responses=responses) == [
        ("A", at("2024-01-01T22:00"), at("2024-01-02T04:00"), 2, 7, 2),
        ("A", at("2024-01-03T04:01"), at("2024-01-03T04:01"), 1, 5, None),
    ]


def test_crop_mix_handles_ties_and_share_changes(run):
    areas = [
        ("Soja", 20, 1),
        ("Milho", 20, 1),
        ("Soja", 21, 3),
        ("Trigo", 21, 1),
        ("Soja", 23, 1),
    ]
    harvest = [
        (crop, f"20{y}/{y + 1}", "MT", float(area), None, 1.0)
        for crop, y, area in areas
    ]
    assert run("state_crop_mix", raw_crop_harvest=harvest) == [
        ("MT", 2021, 2, 2_000, "milho", 0.5, 2, None),
        ("MT", 2022, 2, 4_000, "soja", 0.75, pytest.approx(1.6), 0.5),
        ("MT", 2024, 1, 1_000, "soja", 1, 1, None),
    ]


def test_vintages_reflect_revisions_and_withdrawals(run):
    loads = [
        ("MT", 5, "01-10"),
        ("MT", 6, "03-31T23:59"),
        ("GO", 2, "04-01"),
        ("MT", 0, "10-01"),
    ]
    harvest = [
        ("Soja", "2023/24", uf, 1.0, None, t, at(f"2024-{day}")) for uf, t, day in loads
    ]
    assert [
        row[2:5] for row in run("production_vintages", raw_crop_harvest=harvest)
    ] == [
        (date(2024, 1, 1), 1, 6_000),
        (date(2024, 4, 1), 2, 8_000),
        (date(2024, 10, 1), 1, 2_000),
    ]


SHEET = [["UF", "1999/00", "2023/2024 (est.)", "2023"], ["MT", "1,5", " 2 ", "x"]]


def test_parses_season_labels(run):
    assert run(
        "season_labels", crop_workbooks=[make_workbook(1, "Soja", SHEET, SHEET, SHEET)]
    ) == [
        ("1999/00", "1999/00", 2000, 3),
        ("2023", None, None, 3),
        ("2023/2024 (est.)", "2023/2024", 2120, 3),
    ]


def test_decimal_comma_is_unparseable_only_in_workbooks(run):
    workbooks = [make_workbook(1, "Soja", SHEET, SHEET[:1], SHEET[:1])]
    readings = [{"CHUVA": value} for value in ("1,5", "1.204,5", "1.204,5", None)]
    actual = run(
        "unreadable_numbers",
        crop_workbooks=workbooks,
        reading_responses=[make_response(2, readings)],
    )
    assert actual == [
        ("reading", "precip_mm", "1.204,5", 2),
        ("workbook", "area_plantada_mil_ha", "1,5", 1),
    ]
