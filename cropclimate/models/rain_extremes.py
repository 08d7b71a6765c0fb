"""Extreme rainfall and drought models, pooled by state because station time series are short."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    month,
    nullifzero,
    row_number,
    stddev_samp,
    year,
)

from cropclimate.analytics.stations import get_station_states
from cropclimate.functions.distributions import gamma_cdf, normal_quantile
from cropclimate.functions.numbers import clamp
from cropclimate.sources.scratch import materialize

EULER_GAMMA = 0.5772156649
_MIN_SAMPLE_SIZE = 5


def return_levels(
    daily: DataFrame,
    stations: DataFrame,
    return_years: tuple[int, ...] = (10, 25, 50, 100),
    min_days: int = 300,
) -> DataFrame:
    """Estimate the one-day rainfall return level at a station, per state and return period.

    Fits a Gumbel distribution to the annual maxima of a state's stations by the method of moments.
    """
    scale = stddev_samp("max_1day_mm") * (math.sqrt(6) / math.pi)
    return (
        daily.groupBy("cd_estacao", year("rain_date"))
        .agg(count("*").alias("days_observed"), F.max("rain_mm").alias("max_1day_mm"))
        .filter(col("days_observed") >= min_days)
        .join(get_station_states(stations), "cd_estacao")
        .groupBy("state_code")
        .agg(
            count("*").alias("station_years"),
            (avg("max_1day_mm") - EULER_GAMMA * scale).alias("location_mm"),
            scale.alias("scale_mm"),
        )
        .filter(col("station_years") >= _MIN_SAMPLE_SIZE)
        .withColumn("return_years", explode(lit(list(return_years))))
        .selectExpr(
            "state_code",
            "return_years",
            "station_years",
            "location_mm",
            "scale_mm",
            "location_mm - scale_mm * ln(-ln(1 - 1 / return_years)) AS level_mm",
        )
    )


def standardized_precipitation_index(
    months: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute the SPI drought index for each complete station month, clamped to [-3, 3].

    Fits a gamma distribution to the positive totals per state and calendar month using Thom's
    approximation. The fitted parameters (at most 324 rows) are broadcast.
    """
    group_key = ["state_code", "month_no"]
    months_with_state = months.join(get_station_states(stations), "cd_estacao")
    rainfall = materialize(
        months_with_state.withColumn("month_no", month("month_start"))
    )
    gamma_params = (
        rainfall.withColumn("positive_mm", nullifzero("month_mm"))
        .groupBy(*group_key)
        .agg(
            count("positive_mm").alias("sample"),
            expr("count_if(month_mm = 0) / count(*) AS zero_share"),
            avg("positive_mm").alias("mean_mm"),
            expr("ln(avg(positive_mm)) - avg(ln(positive_mm)) AS log_gap"),
        )
        .filter(f"sample >= {_MIN_SAMPLE_SIZE} AND log_gap > 0.001")
        .withColumn(
            "gamma_shape", expr("(1 + sqrt(1 + 4 * log_gap / 3)) / (4 * log_gap)")
        )
        .withColumn("gamma_scale_mm", expr("mean_mm / gamma_shape"))
    )
    nonzero_cdf = gamma_cdf(col("month_mm"), col("gamma_shape"), col("gamma_scale_mm"))
    return (
        rainfall.join(broadcast(gamma_params), group_key)
        .select(
            "cd_estacao",
            "month_start",
            "state_code",
            "month_mm",
            "gamma_shape",
            "gamma_scale_mm",
            (col("zero_share") + (1 - col("zero_share")) * nonzero_cdf).alias(
                "probability"
            ),
        )
        .withColumn("spi", clamp(normal_quantile(col("probability")), -3, 3))
    )


def drought_events(monthly_spi: DataFrame, threshold: float = -1) -> DataFrame:
    """Find droughts per station: runs of consecutive negative-SPI months that reach the threshold.

    Follows the definition of McKee et al. (1993); ``magnitude`` is the negated sum of SPI over the
    run. A month with no SPI value ends a run.
    """
    by_month = Window.partitionBy("cd_estacao").orderBy("month_start")
    # Gaps and islands: month index minus row number is constant across consecutive dry months.
    run_id = (
        year("month_start") * 12 + month("month_start") - row_number().over(by_month)
    )
    return (
        monthly_spi.filter("spi < 0")
        .withColumn("run", run_id)
        .groupBy("cd_estacao", "state_code", "run")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            count("*").alias("months"),
            F.min("spi").alias("lowest_spi"),
            (-F.sum("spi")).alias("magnitude"),
        )
        .filter(col("lowest_spi") <= threshold)
        .drop("run")
    )
