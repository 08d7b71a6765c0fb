"""Tests that pre-filtering to readings near heavy-rain days before aggregation drops no alerts."""

from cropclimate.analytics import rain_series, rainfall
from tests.support import make_df, collect_sorted


def test_prefilter_drops_distant_readings_and_preserves_alerts(spark):
    rain_by_day = {5: 100.0, 15: 33.3332, 16: 33.3332, 17: 33.3332, 25: 30.0}
    rows = [
        ("A", f"2024-01-{day:02}", rain_by_day.get(day, 0.0))
        for day in [*range(1, 29), 5]
    ]
    valid = rainfall.get_valid_readings(make_df(spark, "raw_weather_measurement", rows))
    filtered = rain_series.filter_near_heavy_days(valid, 3, 100)

    def collect_heavy_periods(readings):
        return collect_sorted(
            rain_series.find_heavy_periods(
                rainfall.compute_daily_totals(readings), 3, 100
            )
        )

    assert [day.day for (day,) in collect_sorted(filtered, "rain_date")] == [
        3,
        4,
        5,
        5,
        6,
        7,
        *range(13, 20),
    ]
    actual = collect_heavy_periods(filtered)
    assert actual == collect_heavy_periods(valid)
    assert [row[1].day for row in actual] == [5, 6, 7, 17]
