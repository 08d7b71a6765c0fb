"""Streaming rainfall aggregations that handle late and duplicate readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    when,
    year,
)

from cropclimate.analytics import rainfall
from cropclimate.analytics.rain_series import find_heavy_periods, filter_near_heavy_days
from cropclimate.analytics.stations import get_station_states
from cropclimate.functions.dates import month_key
from cropclimate.operators.common import greatest_per_key, salted_join
from cropclimate.plans.steps import meanwhile
from cropclimate.plans.views import RawViews
from cropclimate.sources.folders import TableCatalog
from cropclimate.sources.scratch import prevent_large_broadcast, materialize
from cropclimate.sources.sizing import spread
from cropclimate.sources.tables import Table
from cropclimate.streaming.runner import Batch, Pace, run_stream

ALERT_MM = 100
ALERT_DAYS = 3

_STATION_DAY = ["cd_estacao", "rain_date"]


def _get_reading_log(target: TableCatalog, name: str) -> Table:
    """Return the month-partitioned log of all valid readings, used for deduplication."""
    return target.table(
        f"state/{name}", month_key("rain_date"), ["rain_date", "cd_estacao"]
    )


def _any_of(conditions: list[Column]) -> Column:
    """Combine the conditions with OR as a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def _build_pushdown_filter(station_days: DataFrame) -> Column:
    """Build per-month station and date range predicates so Parquet can skip pages of the log."""
    bounds = [agg_func(name) for name in _STATION_DAY for agg_func in (F.min, F.max)]
    monthly_bounds = station_days.groupBy(month_key("rain_date")).agg(*bounds).collect()
    station, day = map(col, _STATION_DAY)
    return _any_of(
        [station.between(*row[1:3]) & day.between(*row[3:5]) for row in monthly_bounds]
    )


def _log_and_load_readings(
    reading_log: Table, batch: Batch, readings: DataFrame, days: int
) -> DataFrame:
    """Append a batch's valid readings to the log and return them with related earlier readings.

    Related readings come from earlier batches, for the same station and at most ``days`` days
    away. ``is_new`` flags the rows from the current batch.
    """
    valid_readings = rainfall.get_valid_readings(readings)
    batch_column = col("batch")
    batch.append_once(
        reading_log,
        valid_readings.withColumn("batch", lit(batch.number).cast("bigint")),
    )
    if batch.is_first:
        return reading_log.read().select(
            *valid_readings.columns, lit(True).alias("is_new")
        )
    affected_keys = batch.materialize(
        valid_readings.selectExpr("*", f"explode(sequence({-days}, {days})) AS shift")
        .selectExpr("cd_estacao", "rain_date + shift AS rain_date")
        .distinct()
    )
    logged = reading_log.read(reading_log.partitions_of(affected_keys)).filter(
        _build_pushdown_filter(affected_keys)
    )
    logged = logged.withColumn("is_new", batch_column == batch.number)
    prior_readings = logged.filter(batch_column < batch.number).join(
        prevent_large_broadcast(affected_keys), _STATION_DAY, "semi"
    )
    return (
        logged.filter("is_new")
        .unionByName(prior_readings)
        .select(*valid_readings.columns, "is_new")
    )


def _sum_state_day_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("state_code", "rain_date").agg(
        F.sum("readings").alias("readings"),
        F.sum("stations").alias("stations"),
        F.sum("rain_mm").alias("rain_mm"),
        F.max("max_reading_mm").alias("max_reading_mm"),
    )


def _compute_state_day_increments(readings: DataFrame) -> DataFrame:
    """Deduplicate the readings and aggregate the new ones into increments per state and day."""
    dedup_columns = ["state_code", *rainfall.READING_COLUMNS]
    grouped = spread(readings, *dedup_columns).groupBy(*dedup_columns)
    return _sum_state_day_totals(
        rainfall.get_valid_readings(grouped.agg(bool_and("is_new").alias("is_new")))
        .groupBy("state_code", *_STATION_DAY)
        .agg(
            count_if("is_new").alias("readings"),
            bool_and("is_new").cast("bigint").alias("stations"),
            expr("sum(precip_mm) FILTER (WHERE is_new) AS rain_mm"),
            F.max("precip_mm").alias("max_reading_mm"),
        )
        .filter("readings > 0")
    )


def track_state_rainfall(
    spark: SparkSession, raw_dir: str, target_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Keep ``state_daily_rainfall`` current; a late reading corrects its own day.

    The station directory is read at each start. Invalid readings and those of stations
    without a state are set aside in the quarantine.
    """
    raw = RawViews(spark, raw_dir)
    target = TableCatalog(spark, target_dir, pace.keep_versions)
    station_states = materialize(get_station_states(raw.directory))
    daily_totals = target.table("state_daily_rainfall", year("rain_date"))
    quarantine = target.quarantine("state_daily_rainfall")
    reading_log = _get_reading_log(target, "state_readings")
    rejection_reason = coalesce(
        rainfall.invalid_reason(), when(isnull("state_code"), "no_state")
    )

    def process_batch(batch: Batch) -> None:
        readings = salted_join(batch.rows, station_states, "cd_estacao", "left")
        rejected = readings.withColumn("reason", rejection_reason).filter(
            "reason IS NOT NULL"
        )
        with meanwhile(spark, lambda: batch.append_once(quarantine, rejected)):
            same_day_readings = _log_and_load_readings(
                reading_log, batch, readings.filter("state_code IS NOT NULL"), 0
            )
            batch.merge_once(
                daily_totals,
                _compute_state_day_increments(same_day_readings),
                _sum_state_day_totals,
            )

    return run_stream(
        daily_totals, raw, "raw_weather_measurement", process_batch, pace
    ).selectExpr(
        "state_code",
        "rain_date",
        "readings",
        "stations",
        "rain_mm / stations AS mean_station_mm",
        "max_reading_mm",
    )


def raise_heavy_rain_alerts(
    spark: SparkSession, raw_dir: str, target_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``heavy_rain_alerts``: one row per station and three-day period with 100 mm or more.

    A period's reading count never decreases, so the upsert keeps the row with the highest count.
    """
    target = TableCatalog(spark, target_dir, pace.keep_versions)
    alerts = target.table("heavy_rain_alerts", year("end_date"))
    reading_log = _get_reading_log(target, "alert_readings")

    def deduplicate_periods(periods: DataFrame) -> DataFrame:
        return greatest_per_key(periods, ["cd_estacao", "end_date"], ["readings"])

    def process_batch(batch: Batch) -> None:
        window_readings = _log_and_load_readings(
            reading_log, batch, batch.rows, ALERT_DAYS - 1
        )
        candidates = filter_near_heavy_days(window_readings, ALERT_DAYS, ALERT_MM)
        periods = find_heavy_periods(
            rainfall.compute_daily_totals(candidates), ALERT_DAYS, ALERT_MM
        )
        batch.merge_once(alerts, periods, deduplicate_periods)

    return run_stream(
        alerts,
        TableCatalog(spark, raw_dir),
        "raw_weather_measurement",
        process_batch,
        pace,
    )
