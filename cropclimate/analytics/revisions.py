"""Track revisions to harvest figures across loads. Each revision supersedes the previous one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    trunc,
)

from cropclimate.functions.dates import MICROS_PER_HOUR, time_bucket, utc_date
from cropclimate.functions.text import clean_code
from cropclimate.operators.common import greatest_per_key, any_null
from cropclimate.operators.merges import HARVEST_KEY
from cropclimate.operators.staging import (
    PRODUCTION_KEY,
    has_production,
    with_staging_columns,
)

_FIGURE_KEY = (*PRODUCTION_KEY, "produto", "safra")
_LATEST_ORDER_COLUMNS = ("loaded_at", "production_ton")


def get_figure_history(harvest: DataFrame) -> DataFrame:
    """Return the timestamp and tonnage of every load of figures with a year, crop and state.

    A null or non-positive tonnage marks the figure as withdrawn.
    """
    valid_loads = with_staging_columns(harvest).filter(~any_null(*PRODUCTION_KEY))
    return valid_loads.select(*_FIGURE_KEY, *_LATEST_ORDER_COLUMNS)


def newest_figures(loads: DataFrame) -> DataFrame:
    """Return the latest load of each figure, including withdrawn figures."""
    return greatest_per_key(loads, _FIGURE_KEY, _LATEST_ORDER_COLUMNS)


def compute_national_totals(figures: DataFrame) -> DataFrame:
    """Sum production per year and crop, excluding withdrawn figures."""
    return (
        figures.filter("production_ton > 0")
        .groupBy("year", "crop_name")
        .agg(
            count("*").alias("figures"),
            count_distinct("state_code").alias("states"),
            F.sum("production_ton").alias("production_ton"),
        )
    )


def production_vintages(harvest: DataFrame) -> DataFrame:
    """Compute national production per year and crop as of the end of each quarter with a load.

    Vintages are cumulative sums of per-figure deltas, which avoids rebuilding a full snapshot
    for every quarter.
    """
    loads = get_figure_history(harvest).withColumn(
        "quarter", trunc(utc_date("loaded_at"), "quarter")
    )
    tonnes = greatest("production_ton", lit(0.0))
    previous_tonnes = lag(tonnes, 1, 0.0).over(
        Window.partitionBy(*_FIGURE_KEY).orderBy("quarter")
    )
    cumulative_window = Window.partitionBy("year", "crop_name").orderBy("quarter")
    return (
        greatest_per_key(loads, [*_FIGURE_KEY, "quarter"], _LATEST_ORDER_COLUMNS)
        .withColumns({"now": tonnes, "before": previous_tonnes})
        .groupBy("year", "crop_name", "quarter")
        .agg(
            expr("sum(int(now > 0) - int(before > 0)) AS added"),
            expr("sum(now - before) AS change_ton"),
        )
        .select(
            "year",
            "crop_name",
            col("quarter").alias("quarter_start"),
            F.sum("added").over(cumulative_window).alias("figures"),
            F.sum("change_ton").over(cumulative_window).alias("production_ton"),
            "change_ton",
        )
    )


def compute_harvest_revisions(harvest: DataFrame) -> DataFrame:
    """Measure how much each production figure changed between its first and latest load.

    A figure can be reloaded any number of times, so estimates are aggregated in two stages to
    limit skew: first within each hour, then across the hourly summaries.
    """
    estimates = (
        harvest.filter(has_production() & ~any_null(*HARVEST_KEY))
        .groupBy("produto", "safra", clean_code("uf").alias("uf"), "loaded_at")
        .agg(F.max("producao_mil_ton").alias("estimate"))
        .selectExpr(
            *HARVEST_KEY,
            "1 AS estimates",
            "estimate AS first_mil_ton",
            "estimate AS latest_mil_ton",
            "loaded_at AS first_loaded_at",
            "loaded_at AS latest_loaded_at",
            "double(NULL) AS largest_step_mil_ton",
        )
        .withColumn("hour", time_bucket("first_loaded_at", MICROS_PER_HOUR))
    )
    hourly_segments = _merge_estimate_segments(estimates, [*HARVEST_KEY, "hour"])
    return _merge_estimate_segments(hourly_segments, list(HARVEST_KEY)).filter(
        "estimates > 1"
    )


def _merge_estimate_segments(segments: DataFrame, key: list[str]) -> DataFrame:
    """Merge consecutive segments of estimates into one summary row per key."""
    previous = lag("latest_mil_ton").over(
        Window.partitionBy(*key).orderBy("first_loaded_at")
    )
    first = min_by("first_mil_ton", "first_loaded_at")
    latest = max_by("latest_mil_ton", "first_loaded_at")
    return (
        segments.withColumn("step", F.abs(col("first_mil_ton") - previous))
        .groupBy(*key)
        .agg(
            F.sum("estimates").alias("estimates"),
            first.alias("first_mil_ton"),
            latest.alias("latest_mil_ton"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("latest_loaded_at").alias("latest_loaded_at"),
            (latest / first).alias("revision_ratio"),
            F.max(greatest("largest_step_mil_ton", "step")).alias(
                "largest_step_mil_ton"
            ),
        )
    )
