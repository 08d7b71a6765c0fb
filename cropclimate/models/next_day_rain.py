"""Next-day rain probability based on the season and recent weather.

The model is a frequency table of wet days per feature combination. Sparse combinations are
smoothed towards the rate for the same weather across all states and months, which is in turn
smoothed towards the overall rate. The table is broadcast because it has at most 28 states
(including unknown) x 12 months x 48 weather combinations.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    month,
    when,
    zeroifnull,
)

from cropclimate.analytics.rainfall import is_wet
from cropclimate.analytics.stations import get_station_states
from cropclimate.sources.scratch import materialize

TEST_START = date(2024, 1, 1)

_WEATHER_FEATURES = ["was_wet", "recent_wet_days", "state_wetness"]
_FEATURE_COLUMNS = ["state_code", "month_no", *_WEATHER_FEATURES]
_WETNESS_BINS = 5
# Pseudo-count: the observed days a feature combination needs to carry as much weight as its prior.
_PRIOR_DAYS = 30


def build_rain_examples(
    daily: DataFrame, stations: DataFrame, test_start: date = TEST_START
) -> DataFrame:
    """Build lagged features for each station-day; ``was_wet`` is null after a missing day.

    ``recent_wet_days`` counts wet days in the three observations before the previous day.
    ``state_wetness`` is the binned fraction of the state's gauges that were wet the previous day.
    """
    by_date = Window.partitionBy("cd_estacao").orderBy("rain_date")
    is_consecutive = datediff("rain_date", F.lag("rain_date").over(by_date)) == 1
    wet_count = sum(
        F.lag("is_wet", lag, False).over(by_date).cast("int") for lag in (2, 3, 4)
    )
    station_days = materialize(
        daily.select("cd_estacao", "rain_date", is_wet().alias("is_wet"))
        .withColumns(
            {
                "was_wet": when(is_consecutive, F.lag("is_wet").over(by_date)),
                "recent_wet_days": wet_count,
            }
        )
        .join(get_station_states(stations), "cd_estacao", "left")
        .fillna({"state_code": "unknown"})
    )
    # Small enough to broadcast: at most 28 rows per calendar day.
    lagged_wetness = station_days.groupBy(
        "state_code", date_add("rain_date", 1).alias("rain_date")
    ).agg(expr(f"int(avg(int(is_wet)) * {_WETNESS_BINS} + 0.5) AS state_wetness"))
    return station_days.join(
        broadcast(lagged_wetness), ["state_code", "rain_date"], "left"
    ).withColumns(
        {"month_no": month("rain_date"), "is_test": col("rain_date") >= test_start}
    )


def fit_rain_model(examples: DataFrame) -> DataFrame:
    """Fit the model by counting training ``days`` and ``wet_days`` per feature combination."""
    return (
        examples.filter("NOT is_test")
        .groupBy(*_FEATURE_COLUMNS)
        .agg(count("*").alias("days"), count_if("is_wet").alias("wet_days"))
    )


def _overall_rate(model: DataFrame) -> DataFrame:
    return model.selectExpr("coalesce(sum(wet_days) / sum(days), 0.5)")


def predict_rain_probability(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the probability of rain for each test day with a reading on the previous day."""
    weather_counts = model.groupBy(*_WEATHER_FEATURES).agg(
        F.sum("days").alias("days_anywhere"),
        F.sum("wet_days").alias("wet_days_anywhere"),
    )
    probability = _overall_rate(model).scalar()
    for wet_days_col, days_col in (
        ("wet_days_anywhere", "days_anywhere"),
        ("wet_days", "days"),
    ):
        smoothed_wet_days = zeroifnull(wet_days_col) + _PRIOR_DAYS * probability
        probability = smoothed_wet_days / (zeroifnull(days_col) + _PRIOR_DAYS)
    return (
        examples.filter("is_test AND was_wet IS NOT NULL")
        .join(broadcast(weather_counts), _WEATHER_FEATURES, "left")
        .join(broadcast(model), _FEATURE_COLUMNS, "left")
        .select(
            "cd_estacao",
            "rain_date",
            "was_wet",
            "is_wet",
            probability.alias("wet_probability"),
        )
    )


def brier_scores(forecasts: DataFrame, model: DataFrame) -> DataFrame:
    """Compute Brier scores for the forecasts and a constant baseline at the training base rate."""
    return forecasts.withColumn("constant", _overall_rate(model).scalar()).selectExpr(
        "count(*) AS test_rows",
        "avg(pow(wet_probability - int(is_wet), 2)) AS model_error",
        "avg(pow(constant - int(is_wet), 2)) AS constant_error",
    )
