"""Yield decomposition: long-term trends, state fixed effects and national year effects."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    pandas_udf,
    regr_slope,
    struct,
    try_divide,
)

from cropclimate.analytics.harvests import with_yields
from cropclimate.functions.numbers import snap_to_zero
from cropclimate.functions.states import is_state
from cropclimate.operators.gold import FACT_KEY, SERIES_KEY

# Later years come from incorrectly parsed season labels such as '2023/2024'.
MAX_VALID_YEAR = 2100
_SLOPE_TOLERANCE = 1e-9


def _theil_sen_slopes(years: pd.Series, yields: pd.Series) -> pd.Series:
    def estimate_slope(x: np.ndarray, y: np.ndarray) -> float:
        dx = x[:, None] - x
        pair_mask = dx > 0
        return np.median((y[:, None] - y)[pair_mask] / dx[pair_mask])

    return pd.Series(map(estimate_slope, years, yields), dtype=float)


def yield_trends(fact: DataFrame, min_years: int = 10) -> DataFrame:
    """Compute each series' least-squares yield trend and outlier-robust Theil-Sen slope.

    A series has one point per year, so it is small enough to collect into a single row.
    """
    slope = regr_slope("yield_ton_per_ha", "year")
    trend_yield = avg("yield_ton_per_ha") + slope * expr("max(year) - avg(year)")
    robust_slope = pandas_udf(_theil_sen_slopes, "double")(
        "points.year", "points.yield_ton_per_ha"
    )
    return (
        with_yields(fact)
        .where(col("year") <= MAX_VALID_YEAR)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            snap_to_zero(slope, _SLOPE_TOLERANCE).alias("slope"),
            trend_yield.alias("trend_yield"),
            collect_list(struct("year", "yield_ton_per_ha")).alias("points"),
        )
        .where(col("years") >= min_years)
        .withColumn("robust_slope", snap_to_zero(robust_slope, _SLOPE_TOLERANCE))
        .drop("points")
    )


def _fit_one_crop(rows: pa.Table) -> pa.Table:
    """Fit two-way fixed effects exactly by demeaning within years and solving for state effects."""
    states = rows["state_code"].combine_chunks().dictionary_encode().indices.to_numpy()
    years = rows["year"].combine_chunks().dictionary_encode().indices.to_numpy()
    log_yields = np.log(rows["yield_ton_per_ha"].to_numpy())
    incidence = np.zeros((states.max() + 1, years.max() + 1))
    incidence[states, years] = 1
    states_per_year = incidence.sum(axis=0)
    demeaned = log_yields - (np.bincount(years, log_yields) / states_per_year)[years]
    normal_matrix = (
        np.diag(incidence.sum(axis=1)) - (incidence / states_per_year) @ incidence.T
    )
    state_effects = np.linalg.lstsq(
        normal_matrix, np.bincount(states, demeaned), rcond=1e-10
    )[0][states]
    year_effects = (np.bincount(years, log_yields - state_effects) / states_per_year)[
        years
    ]
    return rows.append_column(
        "expected_yield", pa.array(np.exp(state_effects + year_effects))
    )


def state_year_effects(fact: DataFrame) -> DataFrame:
    """Compare each yield with the product of the crop's fitted state and year effects.

    A ``local_ratio`` far from 1 indicates a local shock. Crops are fitted independently, each on
    at most 27 rows per year.
    """
    yields = (
        with_yields(fact)
        .where(is_state("state_code"))
        .select(*FACT_KEY, "yield_ton_per_ha")
    )
    return (
        yields.groupBy("crop_name")
        .applyInArrow(_fit_one_crop, f"{yields.schema.toDDL()}, expected_yield double")
        .withColumn("local_ratio", try_divide("yield_ton_per_ha", "expected_yield"))
    )
