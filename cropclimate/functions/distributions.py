"""Gamma CDF and normal quantile functions, which Spark does not provide."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, ln, pandas_udf, signum, sqrt

# Numerator and denominator of Abramowitz and Stegun's formula 26.2.23, lowest power first.
_QUANTILE_NUMERATOR = (2.515517, 0.802853, 0.010328)
_QUANTILE_DENOMINATOR = (1.0, 1.432788, 0.189269, 0.001308)


def _regularized_gamma(x: pd.Series, shape: pd.Series) -> pd.Series:
    log_gamma = shape.map(
        {a: math.lgamma(a + 1) for a in shape.dropna().unique()}
    ).to_numpy()
    a = shape.to_numpy()
    # Cap x to keep the series short; beyond the cap the result is 1 to double precision.
    x = np.minimum(x.to_numpy(), a + 10 * np.sqrt(a) + 40)
    term = np.ones_like(x)
    total = np.ones_like(x)
    n = 0
    while (term > 1e-16 * total).any():
        n += 1
        term *= x / (a + n)
        total += term
    with np.errstate(divide="ignore"):
        return pd.Series(np.minimum(total * np.exp(a * np.log(x) - x - log_gamma), 1))


def gamma_cdf(x: Column, shape: Column, scale: Column) -> Column:
    """Evaluate the gamma cumulative distribution function at a non-negative x."""
    return pandas_udf(_regularized_gamma, "double")(x / scale, shape)


def normal_quantile(probability: Column) -> Column:
    """Approximate the standard normal quantile to within 0.00045."""
    t = sqrt(-2 * ln(greatest(least(probability, 1 - probability), lit(1e-300))))

    def eval_polynomial(coefficients: tuple[float, ...]) -> Column:
        return sum(
            coefficient * t**power for power, coefficient in enumerate(coefficients)
        )

    abs_z = t - eval_polynomial(_QUANTILE_NUMERATOR) / eval_polynomial(
        _QUANTILE_DENOMINATOR
    )
    return signum(probability - 0.5) * abs_z
