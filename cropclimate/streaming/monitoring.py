"""Streaming jobs that monitor station outages and late-arriving readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    flatten,
    lead,
    lit,
    size,
    unix_micros,
    when,
)

from cropclimate.analytics.rainfall import with_rain_date
from cropclimate.functions.dates import (
    MICROS_PER_HOUR,
    month_key,
    time_bucket,
    utc_date,
)
from cropclimate.plans.steps import run_concurrently
from cropclimate.sources.folders import TableCatalog
from cropclimate.sources.tables import Table
from cropclimate.streaming.runner import Batch, Pace, run_stream

OUTAGE_THRESHOLD_HOURS = 192
ON_TIME_DAYS = 7

_OUTAGE_THRESHOLD_MICROS = OUTAGE_THRESHOLD_HOURS * MICROS_PER_HOUR
_PERIOD_MICROS = 90 * 24 * MICROS_PER_HOUR
_OPEN_ENDED_SENTINEL = 2**31 - 1


def _build_active_spans(readings: DataFrame) -> DataFrame:
    """Return the first and last load time per station and time bucket.

    The bucket width equals the outage threshold, so a span cannot contain an outage.
    """
    return (
        readings.groupBy(
            "cd_estacao",
            time_bucket("loaded_at", _OUTAGE_THRESHOLD_MICROS).alias("slice"),
        )
        .agg(F.min("loaded_at").alias("first_at"), F.max("loaded_at").alias("last_at"))
        .drop("slice")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each station's spans not separated by an outage, and add the next span's start time."""
    station_window = Window.partitionBy("cd_estacao").orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_outage = (
        unix_micros("first_at") - unix_micros(previous_end) > _OUTAGE_THRESHOLD_MICROS
    )
    resumed_at = lead("first_at").over(
        Window.partitionBy("cd_estacao").orderBy("first_at")
    )
    return (
        spans.withColumn("follows_outage", follows_outage)
        .withColumn("span", count_if("follows_outage").over(station_window))
        .groupBy("cd_estacao", "span")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .select("cd_estacao", "first_at", "last_at", resumed_at.alias("resumed_at"))
    )


def _detect_outages(spans: DataFrame) -> DataFrame:
    """Return the gaps in activity that exceed the outage threshold.

    The gap after a station's last span is measured up to the latest load time across all rows.
    """
    latest_load_time = spans.agg(F.max("last_at")).scalar()
    gap_micros = unix_micros(coalesce("resumed_at", latest_load_time)) - unix_micros(
        "silent_from"
    )
    return (
        spans.filter("cd_estacao IS NOT NULL")
        .select("cd_estacao", col("last_at").alias("silent_from"), "resumed_at")
        .withColumn("silent_hours", gap_micros / MICROS_PER_HOUR)
        .filter(col("silent_hours") > OUTAGE_THRESHOLD_HOURS)
    )


def detect_outages(
    spark: SparkSession, raw_dir: str, target_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``station_outages``: ongoing or resolved reporting gaps of more than eight days.

    The only state is each station's continuous activity spans. Readings can be merged into them
    in any order, so a late file correctly shortens, splits or removes an outage. Spans and outages
    are partitioned by when the station resumed: a batch cannot change those that closed before
    its earliest load time, so it neither reads nor rewrites them.
    """
    target = TableCatalog(spark, target_dir, pace.keep_versions)
    period = coalesce(
        time_bucket("resumed_at", _PERIOD_MICROS), lit(_OPEN_ENDED_SENTINEL)
    )
    outages = target.table("station_outages", period)
    spans = target.table("state/active_spans", period)

    def process_batch(batch: Batch) -> None:
        unmerged_spans = batch.materialize(_build_active_spans(batch.rows))
        min_period = F.min(time_bucket("first_at", _PERIOD_MICROS))
        (first_period,) = unmerged_spans.select(
            coalesce(min_period, lit(_OPEN_ENDED_SENTINEL))
        ).first()

        def get_affected_partitions(table: Table) -> list[str]:
            return [name for name in table.partitions() if int(name) >= first_period]

        if spans.exists():
            unmerged_spans = unmerged_spans.unionByName(
                spans.read(get_affected_partitions(spans)).drop("resumed_at")
            )
        batch.replace_once(
            spans, get_affected_partitions(spans), _merge_spans(unmerged_spans)
        )
        outages.replace_partitions(
            get_affected_partitions(outages),
            _detect_outages(spans.read(get_affected_partitions(spans))),
        )

    return run_stream(
        outages,
        TableCatalog(spark, raw_dir),
        "raw_weather_measurement",
        process_batch,
        pace,
    )


def _count_delays(delays: DataFrame) -> DataFrame:
    delay = col("delay_days")
    return delays.groupBy("load_date").agg(
        count("*").alias("row_count"),
        count_if(delay.isNull()).alias("undated"),
        count_if(delay < 0).alias("early"),
        count_if(delay.between(0, ON_TIME_DAYS)).alias("on_time"),
        count_if(delay > ON_TIME_DAYS).alias("late"),
        F.max(delay).alias("max_delay_days"),
        collect_set(when(delay > ON_TIME_DAYS, month_key("rain_date"))).alias(
            "late_months"
        ),
    )


def _sum_delay_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("load_date").agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "undated", "early", "on_time", "late")
        ),
        F.max("max_delay_days").alias("max_delay_days"),
        array_distinct(flatten(collect_list("late_months"))).alias("late_months"),
    )


def monitor_lateness(
    spark: SparkSession, raw_dir: str, target_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``reading_lateness`` per load date and append late rows to ``late_readings``."""
    target = TableCatalog(spark, target_dir, pace.keep_versions)
    lateness = target.table("reading_lateness")
    late_readings = target.table("late_readings")

    def process_batch(batch: Batch) -> None:
        delays = (
            with_rain_date(batch.rows)
            .withColumn("load_date", utc_date("loaded_at"))
            .withColumn("delay_days", datediff("load_date", "rain_date").cast("bigint"))
        )
        late_rows = delays.filter(col("delay_days") > ON_TIME_DAYS)
        run_concurrently(
            spark,
            lambda: batch.append_once(late_readings, late_rows),
            lambda: batch.merge_once(
                lateness, _count_delays(delays), _sum_delay_counts
            ),
        )

    counts = run_stream(
        lateness,
        TableCatalog(spark, raw_dir),
        "raw_weather_measurement",
        process_batch,
        pace,
    )
    late_month_count = size("late_months").cast("bigint")
    return counts.withColumn("reopened_months", late_month_count).drop("late_months")
