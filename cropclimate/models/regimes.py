"""Rainfall regimes from k-means clustering of each station's seasonal rainfall profile.

Clusters are initialized by wettest quarter, and the result is never worse than that baseline.
Unlike Spark ML's k-means, this uses no randomness and sums in decimals, so results are deterministic
regardless of partitioning. Each iteration is a single aggregation with one row per regime.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    expr,
    get,
    lit,
    sqrt,
)

from cropclimate.analytics.rainfall import aggregate_by_calendar_month
from cropclimate.errors import ConvergenceError

_MONTHS = range(12)
_MAX_PASSES = 1_000
_CONVERGENCE_TOLERANCE = 0.005


def seasonal_profiles(months: DataFrame) -> DataFrame:
    """Compute each station's mean ``annual_mm`` and its ``profile`` of twelve monthly fractions."""
    means = aggregate_by_calendar_month("avg(cast(month_mm AS decimal(28, 12)))").cast(
        "array<double>"
    )
    return (
        months.groupBy("cd_estacao")
        .agg(means.alias("means"))
        .withColumn(
            "annual_mm", expr("aggregate(means, 0D, (total, mm) -> total + mm)")
        )
        .filter("annual_mm > 0")
        .selectExpr(
            "cd_estacao",
            "annual_mm",
            "transform(means, mm -> mm / annual_mm) AS profile",
        )
    )


def _repeat_sql_per_month(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(month=month) for month in _MONTHS)


_SQUARED_DISTANCE = _repeat_sql_per_month(
    "pow(profile[{month}] - centre[{month}], 2)", " + "
)


def _centroids_sql(centroids: list[list[float]]) -> str:
    arrays = (", ".join(f"{value!r}D" for value in centroid) for centroid in centroids)
    return "array(" + ", ".join(f"array({literals})" for literals in arrays) + ")"


def _wettest_quarter() -> Column:
    profile = col("profile")
    quarters = array(
        *(profile[m] + profile[m + 1] + profile[m + 2] for m in _MONTHS[::3])
    )
    return array_position(quarters, array_max(quarters))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances_sql = f"transform({_centroids_sql(centroids)}, (centre, n) -> struct({_SQUARED_DISTANCE}, n))"
    return expr(f"array_min({distances_sql}).n")


@dataclass(frozen=True)
class _Grouping:
    """A cluster assignment expression with per-cluster ``stations``, ``centre`` and ``spread``."""

    label: Column
    groups: list[Row]

    @classmethod
    def measure(
        cls, profiles: DataFrame, label: Column, earlier_label: Column
    ) -> "_Grouping":
        centroid_sql = _repeat_sql_per_month(
            "double(avg(cast(profile[{month}] AS decimal(18, 17))))"
        )
        spread_sql = _repeat_sql_per_month(
            "max(profile[{month}]) - min(profile[{month}])"
        )
        cluster_stats = (
            profiles.withColumns({"label": label, "earlier_label": earlier_label})
            .groupBy("label")
            .agg(
                count("*").alias("stations"),
                expr("count_if(label != earlier_label) AS moved"),
                expr(f"array({centroid_sql}) AS centre"),
                expr(f"array({spread_sql}) AS spread"),
            )
        )
        return cls(label, sorted(cluster_stats.collect()))

    @property
    def centres(self) -> list[list[float]]:
        return [cluster.centre for cluster in self.groups]

    @property
    def regime(self) -> Column:
        """The cluster label, reindexed to consecutive integers starting at 0."""
        labels = lit([cluster.label for cluster in self.groups]).cast("array<bigint>")
        return array_position(labels, self.label).cast("int") - 1

    def total(self, column: str) -> int:
        return sum(cluster[column] for cluster in self.groups)

    def splitting_centre(self) -> list[float] | None:
        """Return a perturbed centroid to split a large, dispersed cluster.

        Returns None if every cluster has zero spread.
        """
        widest = max(
            self.groups,
            key=lambda cluster: cluster.stations * np.square(cluster.spread).sum(),
        )
        centroid = list(widest.centre)
        centroid[np.argmax(widest.spread)] += max(widest.spread) / (4 * widest.stations)
        return centroid if any(widest.spread) else None


def _refine_clusters(
    profiles: DataFrame, clustering: _Grouping, num_clusters: int
) -> _Grouping:
    """Run k-means iterations until there are enough clusters and the assignments converge."""
    for _ in range(_MAX_PASSES):
        new_centroid = (
            clustering.splitting_centre()
            if len(clustering.groups) < num_clusters
            else None
        )
        centroids = (
            [*clustering.centres, new_centroid] if new_centroid else clustering.centres
        )
        updated = _Grouping.measure(
            profiles, _nearest_centroid(centroids), clustering.regime
        )
        if not new_centroid and updated.total(
            "moved"
        ) <= _CONVERGENCE_TOLERANCE * updated.total("stations"):
            return clustering
        clustering = updated
    raise ConvergenceError(
        f"the rainfall regimes still move after {_MAX_PASSES} passes"
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Assign each station a ``regime``, with its centroid (``centre``) and the distance to it.

    ``profiles`` is scanned once per iteration, so it should be materialized.
    """
    if num_clusters < 4:
        raise ValueError(
            "the search starts from four quarters, so it needs at least four regimes"
        )
    clustering = _Grouping.measure(profiles, _wettest_quarter(), lit(None))
    if clustering.groups:
        clustering = _refine_clusters(profiles, clustering, num_clusters)
    centroids = expr(_centroids_sql(clustering.centres)).cast("array<array<double>>")
    return (
        profiles.withColumn("regime", clustering.regime)
        .withColumn("centre", get(centroids, "regime"))
        .withColumn("centre_distance", sqrt(expr(_SQUARED_DISTANCE)))
        .drop("profile")
    )
