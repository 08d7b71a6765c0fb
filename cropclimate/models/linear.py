"""Linear models: fitted with Spark ML, stored as a table, applied as a column expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, exp, explode, lit, map_from_arrays

_INTERCEPT = "(intercept)"
# Minimal L2 regularization keeps the fit well defined on small or collinear datasets.
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (col(name) * weight for name, weight in sorted(self.weights.items()))
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        """Convert the score from log odds to a probability."""
        return 1 / (1 + exp(-self.score()))

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to ``(term, weight)`` rows."""
        terms = {_INTERCEPT: self.intercept, **self.weights}
        entries = map_from_arrays(lit(list(terms)), lit(list(terms.values())))
        return spark.range(1, numPartitions=1).select(
            explode(entries).alias("term", "weight")
        )

    @classmethod
    def from_rows(cls, df: DataFrame) -> "LinearModel":
        """Deserialize a model from the output of :meth:`to_rows`."""
        terms = dict(df.collect())
        return cls(terms.pop(_INTERCEPT), terms)


def _fit(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    features: Sequence[str],
    label: Column,
) -> LinearModel:
    examples = df.select(
        array_to_vector(array(*features).cast("array<double>")).alias("features"),
        label.cast("double").alias("label"),
    )
    model = estimator.fit(examples)
    return LinearModel(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a linear regression. Empty input returns a model that always predicts 0."""
    if df.isEmpty():
        return LinearModel()
    return _fit(
        LinearRegression(regParam=_RIDGE_PENALTY, solver="normal"), df, features, label
    )


def fit_logistic(df: DataFrame, features: Sequence[str], label: Column) -> LinearModel:
    """Fit a logistic regression.

    The model predicts a constant probability of 0 or 1 for single-class training data, and 0.5
    if the training data is empty.
    """
    positive_rate = df.agg(avg(label.cast("double"))).first()[0]
    if positive_rate in (None, 0, 1):
        return LinearModel({None: 0.0, 0: -math.inf, 1: math.inf}[positive_rate])
    return _fit(
        LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4), df, features, label
    )
