"""Yield forecast and crop failure risk models based on yield history and seasonal rainfall.

Both models use log ratios to a series' recent median yield, so one set of coefficients applies
to all crops and outliers have limited influence on a forecast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    expr,
    floor,
    last,
    least,
    lit,
    ln,
    percentile,
    stddev_pop,
    when,
    zeroifnull,
)

from cropclimate.analytics.crop_weather import with_rain_ratio
from cropclimate.analytics.harvests import is_failure, with_baselines, with_yields
from cropclimate.functions.numbers import clamp
from cropclimate.models.linear import LinearModel, fit_least_squares, fit_logistic
from cropclimate.operators.gold import FACT_KEY, SERIES_KEY, series_window

LAST_TRAINING_YEAR = 2022
FORECAST_FEATURES = ("latest_deviation", "history_age", "log_rain")
RISK_FEATURES = ("log_rain", "drought_depth", "baseline_excess", "volatility")

_HISTORY_ROWS = 10
_MIN_HISTORY_ROWS = 5
_MAX_LOG_DEVIATION = 0.5
_PROBABILITY_BINS = 100_000


def _log_rain() -> Column:
    return zeroifnull(ln(clamp("rain_ratio", 0.25, 2)))


def _clamp_log_ratio(log_ratio: Column) -> Column:
    return clamp(log_ratio, -_MAX_LOG_DEVIATION, _MAX_LOG_DEVIATION)


def _train_test_split(last_training_year: int) -> Column:
    return when(col("year") <= last_training_year, "train").otherwise("test")


def build_forecast_examples(
    fact: DataFrame,
    seasons: DataFrame,
    last_training_year: int = LAST_TRAINING_YEAR,
    horizon_years: int = 2,
    history_rows: int = _HISTORY_ROWS,
) -> DataFrame:
    """Build forecast features for harvests with at least five earlier training harvests.

    All test harvests in a series share one window position, just after the last training harvest,
    to prevent leakage between them. Features use a lookback of ``history_rows`` harvests.
    """
    is_test = col("year") > last_training_year
    lookback = (
        Window.partitionBy(*SERIES_KEY).orderBy("place").rangeBetween(-history_rows, -1)
    )
    examples = (
        with_yields(fact)
        .filter(col("year") <= last_training_year + horizon_years)
        .withColumn(
            "place", count_if(~is_test).over(series_window()) + is_test.cast("int")
        )
        .select(
            *FACT_KEY,
            "place",
            _train_test_split(last_training_year).alias("split"),
            col("yield_ton_per_ha").alias("actual_yield"),
            last("yield_ton_per_ha").over(lookback).alias("naive_yield"),
            percentile("yield_ton_per_ha", 0.5).over(lookback).alias("usual_yield"),
            least(col("year") - avg("year").over(lookback), lit(20)).alias(
                "history_age"
            ),
        )
        .filter(col("place") > _MIN_HISTORY_ROWS)
    )
    return with_rain_ratio(examples, seasons, "left").withColumns(
        {
            "latest_deviation": _clamp_log_ratio(expr("ln(naive_yield / usual_yield)")),
            "log_rain": _log_rain(),
        }
    )


def fit_forecast(examples: DataFrame) -> LinearModel:
    """Fit a linear model of the log ratio of actual yield to the series' recent median."""
    deviation = _clamp_log_ratio(expr("ln(actual_yield / usual_yield)"))
    return fit_least_squares(
        examples.filter("split = 'train'"), FORECAST_FEATURES, deviation
    )


def forecast_yields(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return the actual, naive (last known) and predicted yield for each test harvest."""
    predicted = (col("usual_yield") * exp(clamp(model.score(), -1, 1))).alias(
        "predicted_yield"
    )
    return examples.filter("split = 'test'").select(
        *FACT_KEY, "actual_yield", "naive_yield", predicted
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the model and of the naive forecast."""
    return forecasts.selectExpr(
        "count(*) AS test_rows",
        "avg(abs(ln(predicted_yield / actual_yield))) AS model_error",
        "avg(abs(ln(naive_yield / actual_yield))) AS naive_error",
    )


def build_risk_examples(
    fact: DataFrame,
    seasons: DataFrame,
    last_training_year: int = LAST_TRAINING_YEAR,
    history_years: int = _HISTORY_ROWS,
) -> DataFrame:
    """Build risk features and failure labels for harvests with a baseline and rainfall data.

    The features cover seasonal dryness, historical volatility, and how far a few good years have
    inflated the baseline above the median yield of the last ``history_years``.
    """
    lookback = series_window().rangeBetween(-history_years, -1)
    median_yield = percentile("yield_ton_per_ha", 0.5).over(lookback)
    harvests = (
        with_baselines(fact)
        .withColumns(
            {
                "baseline_excess": _clamp_log_ratio(
                    ln(col("baseline_yield") / median_yield)
                ),
                "volatility": _clamp_log_ratio(
                    stddev_pop(ln("yield_ton_per_ha")).over(lookback)
                ),
            }
        )
        .filter("baseline_yield IS NOT NULL")
    )
    return with_rain_ratio(harvests, seasons).select(
        *FACT_KEY,
        _train_test_split(last_training_year).alias("split"),
        is_failure().alias("is_failure"),
        "rain_ratio",
        _log_rain().alias("log_rain"),
        expr("greatest(0.8D - rain_ratio, 0) AS drought_depth"),
        "baseline_excess",
        "volatility",
    )


def fit_risk(examples: DataFrame) -> LinearModel:
    """Fit a logistic regression for crop failure on the training split."""
    return fit_logistic(
        examples.filter("split = 'train'"), RISK_FEATURES, col("is_failure")
    )


def predict_failure_risk(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``failure_probability`` to each example and drop the feature columns."""
    return examples.withColumn("failure_probability", model.probability()).drop(
        *RISK_FEATURES
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC per split: the probability that a failure ranks above a non-failure.

    Probabilities are grouped into 100,000 bins to bound the size of each split's window partition.
    """
    probability_bin = floor(col("failure_probability") * _PROBABILITY_BINS).alias(
        "step"
    )
    negatives_below = (
        F.sum("good").over(Window.partitionBy("split").orderBy("step"))
        - col("good") / 2
    )
    return (
        predictions.groupBy("split", probability_bin)
        .agg(
            count_if("is_failure").alias("failed"),
            expr("count_if(NOT is_failure) AS good"),
        )
        .withColumn("good_below", negatives_below)
        .groupBy("split")
        .agg(
            F.sum("failed").alias("failures"),
            F.sum("good").alias("good_harvests"),
            expr(
                "try_divide(sum(failed * good_below), double(sum(failed)) * sum(good)) AS auc"
            ),
        )
    )
