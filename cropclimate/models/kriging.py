"""Monthly rainfall interpolation with uncertainty, using local kriging with an altitude effect.

1. Aggregate gauges into *supports* (quarter-degree cells), so duplicate and clustered gauges count
   once and later steps scale with the area covered rather than the number of gauges.
2. Standardize support values into *anomalies* using each month's mean and standard deviation.
3. Use differences between neighbouring supports to fit the altitude effect and an exponential
   variogram, which models how spatial correlation decays with distance.
4. Estimate each target from the nearest supports with data for that year. Far from any support,
   the estimate reverts to the monthly mean and its uncertainty to the monthly standard deviation.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    lit,
    rint,
    stddev_pop,
    year,
    zeroifnull,
)

from cropclimate.analytics.rainfall import aggregate_by_calendar_month
from cropclimate.functions.geo import AXES, cartesian
from cropclimate.operators import spatial
from cropclimate.operators.spatial import GRID_STEPS_PER_DEGREE, LOCATION_KEY
from cropclimate.sources.scratch import materialize

NEIGHBORS = 12

_GRID_POINT = ["lat_index", "lon_index"]
_SUPPORTS_PER_DEGREE = 4
_LAG_KM = 25
_SOLVE_BATCH_SIZE = 500


@dataclass(frozen=True)
class Variogram:
    """Fitted variogram parameters, in units of the monthly standard deviation.

    ``nugget`` is the fraction of variance that is uncorrelated even between adjacent supports.
    The remaining covariance decays by a factor of e every ``range_km``.
    """

    nugget: float = 0.5
    range_km: float = 300.0
    effect_per_km_altitude: float = 0.0

    def covariance(self, offsets_m: np.ndarray) -> np.ndarray:
        """Return the covariance for offset vectors along the last axis, or 0 for NaN offsets."""
        distance_km = np.linalg.norm(offsets_m, axis=-1) / 1000
        return np.nan_to_num((1 - self.nugget) * np.exp(-distance_km / self.range_km))

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        values = (lit(value).alias(name) for name, value in asdict(self).items())
        return spark.range(1, numPartitions=1).select(*values)


@dataclass(frozen=True)
class Observations:
    """Input data for fitting and prediction.

    ``supports`` holds each support's id, position and altitude, and ``anomalies`` its twelve values
    per year. ``months`` holds each month's mean and standard deviation, and is broadcast because
    it has at most 2,400 rows.
    """

    supports: DataFrame
    anomalies: DataFrame
    months: DataFrame


def _means(*columns: str) -> list[Column]:
    return [avg(name).alias(name) for name in columns]


def build_observations(months: DataFrame, stations: DataFrame) -> Observations:
    """Aggregate and standardize complete station months; ``stations`` must include altitudes."""
    row, column = (floor(col(name) * _SUPPORTS_PER_DEGREE) for name in LOCATION_KEY)
    support_months = materialize(
        months.join(stations.filter("latitude IS NOT NULL"), "cd_estacao")
        .groupBy((row * 361 * _SUPPORTS_PER_DEGREE + column).alias("id"), "month_start")
        .agg(*_means("month_mm", *LOCATION_KEY, "altitude_m"))
    )
    supports = materialize(
        support_months.groupBy("id").agg(*_means(*LOCATION_KEY, "altitude_m"))
    )
    monthly_stats = materialize(
        support_months.groupBy("month_start").agg(
            avg("month_mm").alias("mean_mm"), stddev_pop("month_mm").alias("spread_mm")
        )
    )
    anomalies = materialize(
        support_months.join(broadcast(monthly_stats), "month_start")
        .withColumn(
            "anomaly", expr("zeroifnull(try_divide(month_mm - mean_mm, spread_mm))")
        )
        .groupBy("id", year("month_start").alias("year"))
        .agg(aggregate_by_calendar_month("max(anomaly)").alias("anomalies"))
        .join(supports.withColumns(cartesian()).drop(*LOCATION_KEY), "id")
    )
    return Observations(supports, anomalies, monthly_stats)


def _reporting_supports(observed: Observations) -> DataFrame:
    return observed.anomalies.select("id", "year").join(observed.supports, "id")


def find_support_neighbors(observed: Observations) -> DataFrame:
    """Return one row per support, year and nearest ``neighbor_id``, with ``distance_km``."""
    nearest = spatial.nearest_neighbors(
        _reporting_supports(observed), NEIGHBORS, by=["year"]
    )
    return materialize(nearest.join(observed.supports, "id"))


class Extent(NamedTuple):
    """A bounding box in degrees."""

    south: float
    west: float
    north: float
    east: float


def _grid_points(spark: SparkSession, extent: Extent) -> DataFrame:
    """Generate the half-degree grid covering the extent (260,281 points for the whole Earth)."""
    south, west = (math.floor(bound * GRID_STEPS_PER_DEGREE) for bound in extent[:2])
    north, east = (math.ceil(bound * GRID_STEPS_PER_DEGREE) for bound in extent[2:])
    lon_index_sql = f"explode(sequence({west}, {east})) AS lon_index"
    return spark.range(south, north + 1).selectExpr(
        "int(id) AS lat_index", lon_index_sql
    )


def find_grid_neighbors(
    observed: Observations, stations: DataFrame, extent: Extent | None = None
) -> DataFrame:
    """Return one row per half-degree grid point in the extent, year and nearest support.

    The extent defaults to the bounding box of the stations. A grid point's altitude is the mean
    over the stations that snap to it, including those without readings. If there are none, it is
    null and no altitude correction is applied.
    """
    steps = GRID_STEPS_PER_DEGREE
    to_grid = {
        i: rint(col(name) * steps).cast("int")
        for i, name in zip(_GRID_POINT, LOCATION_KEY)
    }
    from_grid = {name: col(i) / steps for i, name in zip(_GRID_POINT, LOCATION_KEY)}
    geolocated = stations.filter("latitude IS NOT NULL")
    bounds = (
        zeroifnull(agg_fn(name)) for agg_fn in (F.min, F.max) for name in LOCATION_KEY
    )
    points = _grid_points(
        stations.sparkSession, extent or Extent(*geolocated.select(*bounds).first())
    )
    altitudes = (
        geolocated.withColumns(to_grid).groupBy(*_GRID_POINT).agg(*_means("altitude_m"))
    )
    years = observed.months.agg(collect_set(year("month_start"))).scalar()
    grid = materialize(
        points.join(altitudes, _GRID_POINT, "left")
        .withColumns({**from_grid, "year": years})
        .withColumn("year", explode("year"))
    )
    nearest = spatial.nearest_to_locations(
        grid, _reporting_supports(observed), NEIGHBORS, by=["year"]
    )
    return materialize(
        grid.join(nearest, ["year", *LOCATION_KEY]).selectExpr(
            *grid.columns,
            "nearest[0].distance_km AS nearest_km",
            "explode(nearest.id) AS neighbor_id",
        )
    )


def _lag_sums(observed: Observations, neighbors: DataFrame) -> DataFrame:
    """Aggregate differences between neighbours into 25 km lag bins (at most 801 rows)."""
    neighbor_anomalies = observed.anomalies.selectExpr(
        "id AS neighbor_id",
        "year",
        "anomalies AS theirs",
        "altitude_m AS their_altitude_m",
    )
    return (
        neighbors.drop("altitude_m")
        .join(observed.anomalies, ["id", "year"])
        .join(neighbor_anomalies, ["neighbor_id", "year"])
        .selectExpr(
            "distance_km",
            "zeroifnull(altitude_m - their_altitude_m) / 1000 AS climb",
            "inline(arrays_zip(anomalies, theirs)) AS (own, other)",
        )
        .withColumn("difference", expr("own - other"))
        .filter("difference IS NOT NULL")
        .groupBy(floor(col("distance_km") / _LAG_KM).alias("lag"))
        .agg(
            avg("distance_km"),
            count("*"),
            expr("sum(difference * difference)"),
            expr("sum(difference * climb)"),
            expr("sum(climb * climb)"),
        )
    )


def fit_variogram(observed: Observations, neighbors: DataFrame) -> Variogram:
    """Fit the altitude effect and residual variogram on pairs from :func:`find_support_neighbors`.

    Runs a grid search over ranges, fitting the nugget for each by weighted least squares.
    """
    lags = np.array(sorted(_lag_sums(observed, neighbors).collect()), dtype=float)
    if not len(lags):
        return Variogram()
    _, distance_km, n_pairs, diff_sq, cross_products, alt_diff_sq = lags.T
    effect = cross_products.sum() / alt_diff_sq.sum() if alt_diff_sq.any() else 0.0
    covariance = 1 - (
        diff_sq - 2 * effect * cross_products + effect**2 * alt_diff_sq
    ) / (2 * n_pairs)
    weight = n_pairs / np.maximum(distance_km, _LAG_KM)
    ranges = np.geomspace(10, 10_000, 120)
    decay = np.exp(-distance_km / ranges[:, None]).clip(1e-100)
    partial_sill = (
        (weight * decay) @ covariance / (weight * decay**2).sum(axis=1)
    ).clip(0, 0.99)
    best_index = ((partial_sill[:, None] * decay - covariance) ** 2 @ weight).argmin()
    return Variogram(
        float(1 - partial_sill[best_index]), float(ranges[best_index]), float(effect)
    )


def _solve_kriging_systems(
    targets: pa.RecordBatch, model: Variogram
) -> dict[str, np.ndarray]:
    """Solve the kriging systems for all twelve months of each target and year.

    Arrays are indexed by target, month and support. All systems are padded to the same size, and
    supports with missing values get zero weight.
    """
    counts = targets["supports"].value_lengths().to_numpy()
    support_mask = np.arange(counts.max()) < counts[:, None]
    supports = targets["supports"].flatten()

    def pad_with_nan(values: pa.Array, *shape: int) -> np.ndarray:
        result = np.full((*support_mask.shape, *shape), np.nan)
        result[support_mask] = values.to_numpy(zero_copy_only=False).reshape(-1, *shape)
        return result

    altitude = targets["altitude_m"].to_numpy(zero_copy_only=False)
    alt_diff_km = (
        np.nan_to_num(altitude[:, None] - pad_with_nan(supports.field("altitude_m")))
        / 1000
    )
    values = pad_with_nan(supports.field("anomalies").flatten(), 12).transpose(0, 2, 1)
    values += model.effect_per_km_altitude * alt_diff_km[:, None]
    has_value = ~np.isnan(values)

    support_coords = np.stack(
        [pad_with_nan(supports.field(axis)) for axis in AXES], axis=-1
    )
    target_coords = np.stack([targets[axis].to_numpy() for axis in AXES], axis=-1)
    target_cov = (
        model.covariance(support_coords - target_coords[:, None])[:, None] * has_value
    )
    support_cov = model.covariance(
        support_coords[:, :, None] - support_coords[:, None]
    )[:, None]
    support_cov = np.maximum(
        support_cov * (has_value[..., None] & has_value[:, :, None]),
        np.eye(counts.max()),
    )
    weights = np.linalg.solve(support_cov, target_cov[..., None])[..., 0]
    return {
        "month_no": np.tile(np.arange(1, 13, dtype=np.int32), (len(targets), 1)),
        "anomaly": (weights * np.nan_to_num(values)).sum(axis=2),
        "variance": 1 - (weights * target_cov).sum(axis=2),
        "supports_used": has_value.sum(axis=2),
    }


def _krige(
    neighbors: DataFrame, key: list[str], observed: Observations, model: Variogram
) -> DataFrame:
    """Estimate monthly rainfall for each target in ``neighbors``, identified by ``key`` columns."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SOLVE_BATCH_SIZE):
                targets = batch.slice(start, _SOLVE_BATCH_SIZE)
                result = targets.select([*key, "year"]).take(
                    np.arange(len(targets)).repeat(12)
                )
                for name, values in _solve_kriging_systems(targets, model).items():
                    result = result.append_column(name, pa.array(values.ravel()))
                yield result

    supports = observed.anomalies.selectExpr(
        "id AS neighbor_id", "year", "struct(x, y, z, altitude_m, anomalies) AS support"
    )
    result_ddl = (
        "year int, month_no int, anomaly double, variance double, supports_used bigint"
    )
    return (
        neighbors.join(supports, ["neighbor_id", "year"])
        .groupBy(*dict.fromkeys([*key, *LOCATION_KEY, "altitude_m", "year"]))
        .agg(collect_list("support").alias("supports"))
        .withColumns(cartesian())
        .mapInArrow(
            predict_batches, f"{neighbors.select(*key).schema.toDDL()}, {result_ddl}"
        )
        .withColumn("month_start", expr("make_date(year, month_no, 1)"))
        .join(broadcast(observed.months), "month_start")
        .selectExpr(
            *key,
            "month_start",
            "greatest(mean_mm + spread_mm * anomaly, 0) AS rain_mm",
            "spread_mm * sqrt(variance) AS rain_sd_mm",
            "supports_used",
        )
    )


def rainfall_surface(
    observed: Observations, neighbors: DataFrame, model: Variogram
) -> DataFrame:
    """Estimate monthly rain and its standard deviation on the :func:`find_grid_neighbors` grid."""
    return _krige(neighbors, [*_GRID_POINT, "nearest_km"], observed, model)


def cross_validate(
    observed: Observations, neighbors: DataFrame, model: Variogram
) -> DataFrame:
    """Return observed monthly rainfall and its leave-one-out estimate for each support.

    ``neighbors`` is the output of :func:`find_support_neighbors`.
    """
    actual = (
        observed.anomalies.selectExpr(
            "id", "year", "posexplode(anomalies) AS (months_in, anomaly)"
        )
        .filter("anomaly IS NOT NULL")
        .withColumn("month_start", expr("make_date(year, months_in + 1, 1)"))
        .join(broadcast(observed.months), "month_start")
    )
    estimates = _krige(neighbors, ["id", *LOCATION_KEY], observed, model)
    return estimates.join(actual.hint("merge"), ["id", "month_start"]).selectExpr(
        *LOCATION_KEY,
        "month_start",
        "greatest(mean_mm + spread_mm * anomaly, 0) AS observed_mm",
        "rain_mm",
        "rain_sd_mm",
        "mean_mm AS month_mean_mm",
    )


def validation_errors(cv_results: DataFrame) -> DataFrame:
    """Compute held-out RMSE for the model and monthly mean baseline, and 95% interval coverage."""
    return cv_results.selectExpr(
        "count(*) AS held_out_rows",
        "sqrt(avg(pow(rain_mm - observed_mm, 2))) AS model_error",
        "sqrt(avg(pow(month_mean_mm - observed_mm, 2))) AS month_mean_error",
        "avg(int(abs(rain_mm - observed_mm) <= 1.96 * rain_sd_mm)) AS interval_coverage",
    )
