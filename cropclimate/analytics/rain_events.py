"""Sub-daily rain events, derived from reading times that the raw table does not store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lag,
    to_json,
    unix_micros,
    when,
)

from cropclimate.analytics.rainfall import get_valid_readings
from cropclimate.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, time_bucket
from cropclimate.functions.numbers import parse_comma_number
from cropclimate.operators import feeds
from cropclimate.operators.common import greatest_per_key

# Parse the hour as a variant to distinguish the string "1200" from the number 1200.
_RECORD_SCHEMA = (
    "struct<CD_ESTACAO:string,DT_MEDICAO:string,CHUVA:string,HR_MEDICAO:variant>"
)


def parse_timestamped_readings(responses: DataFrame) -> DataFrame:
    """Return the latest valid ``(cd_estacao, read_at, precip_mm)`` per station and minute."""
    validated = feeds.judge_responses(responses, feeds.READINGS, _RECORD_SCHEMA)
    records = feeds.explode_records(validated, feeds.READINGS).select(
        "fetched_at",
        "response_id",
        "position",
        col("record.CD_ESTACAO").alias("cd_estacao"),
        col("record.DT_MEDICAO").alias("measurement_date"),
        parse_comma_number(col("record.CHUVA")).alias("precip_mm"),
        to_json("record.HR_MEDICAO").alias("hour"),
    )
    epoch_minute_sql = "unix_date(rain_date) * 1440L + int(substr(hour, 2, 2)) * 60 + int(substr(hour, 4, 2))"
    order_columns = ["fetched_at", "response_id", "position"]
    valid_readings = get_valid_readings(
        records.filter(col("hour").rlike('^"([01][0-9]|2[0-3])[0-5][0-9]"$'))
    )
    timestamped = valid_readings.selectExpr(
        "cd_estacao",
        f"timestamp_seconds(({epoch_minute_sql}) * 60) AS read_at",
        "precip_mm",
        *order_columns,
    )
    return greatest_per_key(timestamped, ["cd_estacao", "read_at"], order_columns).drop(
        *order_columns
    )


def _with_intensity(readings: DataFrame) -> DataFrame:
    """Add ``mm_per_hour`` since the previous reading, if it is at most 24 hours earlier.

    The window is partitioned by station and day; each partition also gets the previous day's rows.
    """
    reading_day = time_bucket("read_at", MICROS_PER_DAY)
    prev_read_at = lag("read_at").over(
        Window.partitionBy("cd_estacao", "day").orderBy("read_at")
    )
    elapsed_hours = (
        unix_micros("read_at") - unix_micros(prev_read_at)
    ) / MICROS_PER_HOUR
    return (
        readings.withColumn("day", explode(array(reading_day, reading_day + 1)))
        .withColumn(
            "mm_per_hour", when(elapsed_hours <= 24, col("precip_mm") / elapsed_hours)
        )
        .filter(col("day") == reading_day)
    )


def detect_rain_events(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Sessionize each station's wet readings into events, splitting at gaps over ``max_gap_hours``.

    ``readings`` is the result of :func:`parse_timestamped_readings`. A time bucket as wide as the
    maximum gap cannot contain two events, so readings are pre-aggregated by bucket and the
    per-station window only processes a few rows per day.
    """
    max_gap_micros = max_gap_hours * MICROS_PER_HOUR
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("wet_readings").alias("wet_readings"),
        F.sum("rain_mm").alias("rain_mm"),
        F.max("peak_mm_per_hour").alias("peak_mm_per_hour"),
    ]
    station_window = Window.partitionBy("cd_estacao").orderBy("started_at")
    gap_micros = unix_micros("started_at") - unix_micros(
        lag("ended_at").over(station_window)
    )
    return (
        _with_intensity(readings)
        .filter("precip_mm > 0")
        .selectExpr(
            "cd_estacao",
            "read_at AS started_at",
            "read_at AS ended_at",
            "1 AS wet_readings",
            "precip_mm AS rain_mm",
            "mm_per_hour AS peak_mm_per_hour",
        )
        .groupBy("cd_estacao", time_bucket("started_at", max_gap_micros).alias("slice"))
        .agg(*aggregations)
        .withColumn("follows_pause", gap_micros > max_gap_micros)
        .withColumn("event", count_if("follows_pause").over(station_window))
        .groupBy("cd_estacao", "event")
        .agg(*aggregations)
        .drop("event")
    )
