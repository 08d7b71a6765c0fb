"""Exact nearest-neighbour and grid joins for points with ``latitude`` and ``longitude``."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from cropclimate.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    EARTH_RADIUS_M,
    cartesian,
    distance_km,
    vector_length,
)
from cropclimate.operators.cubes import (
    CUBE_KEY,
    bounding_box,
    with_cube_index,
    explode_to_nearby_cubes,
)
from cropclimate.sources.scratch import materialize

LOCATION_KEY = ["latitude", "longitude"]
GRID_STEPS_PER_DEGREE = 2

# Cube side length at each grid level, in metres; the largest exceeds the Earth's diameter.
_CUBE_SIDES = [2.0**level for level in range(-2, 25)]
# Distances below this round to 0 m, so such candidates tie and are ranked by id alone.
_TIE_TOLERANCE_M = 0.499
_BOXES_PER_METRE = 8


def _explode_cube_levels(
    points: DataFrame, sides: Sequence[float] = _CUBE_SIDES
) -> DataFrame:
    sides_array = expr("array(" + ", ".join(f"{side}D" for side in sides) + ")")
    return with_cube_index(
        points.withColumn("side", explode(sides_array.cast("array<double>"))), "side"
    )


def _distance_to_far_corner() -> Column:
    return vector_length("greatest({axis} - min_{axis}, max_{axis} - {axis})")


def _with_search_radius(
    locations: DataFrame,
    candidates: DataFrame,
    k: int,
    max_distance_m: float,
    by: Sequence[str],
) -> DataFrame:
    """Add a ``radius`` covering each location's k nearest, and the cube ``side`` to search.

    Any enclosing cube with at least k candidates gives an upper bound: the distance to the
    farthest corner of their bounding box. The radius is padded to include all candidates that tie
    after rounding to whole metres.
    """
    cube_keys = [*by, "side", *CUBE_KEY]
    eligible_cubes = (
        _explode_cube_levels(candidates)
        .groupBy(*cube_keys)
        .agg(count("*").alias("candidates"), *bounding_box())
        .filter(col("candidates") >= k)
    )
    upper_bound = least(F.min(_distance_to_far_corner()), lit(max_distance_m))
    return (
        _explode_cube_levels(locations)
        .join(materialize(eligible_cubes), cube_keys, "left")
        .groupBy(*locations.columns)
        .agg(
            when(upper_bound < _TIE_TOLERANCE_M, 0.501)
            .otherwise(upper_bound + 1.001)
            .alias("radius")
        )
        .withColumn("side", expr("pow(2, ceil(log2(radius)))"))
    )


def _split_dense_cubes(
    probes: DataFrame, indexed_df: DataFrame, k: int, cube_keys: list[str]
):
    """Return both join inputs with the additional join keys ``box`` and ``is_tied``.

    The smallest cubes are subdivided into boxes. When all candidates in a box tie on distance to
    a location, that location joins only the first k by id, regardless of how dense the box is.
    """
    box_hash = xxhash64(*(floor(col(axis) * _BOXES_PER_METRE) for axis in AXES))
    bucketed_df = indexed_df.withColumn(
        "box", when(col("side") == 1, box_hash).otherwise(0)
    )
    box_bounds = bucketed_df.groupBy(*cube_keys, "box").agg(*bounding_box())
    is_tied = (col("side") == 1) & (_distance_to_far_corner() < _TIE_TOLERANCE_M)
    box_probes = probes.join(box_bounds.hint("merge"), cube_keys).withColumn(
        "is_tied", is_tied
    )
    rank = row_number().over(Window.partitionBy(*cube_keys, "box").orderBy("id"))
    top_k_df = (
        bucketed_df.filter("side = 1")
        .withColumn("place", rank)
        .filter(col("place") <= k)
    )
    all_candidates = bucketed_df.withColumn("is_tied", lit(False))
    return box_probes, all_candidates.unionByName(
        top_k_df.withColumn("is_tied", lit(True))
    )


def candidate_pairs(
    points: DataFrame,
    candidates: DataFrame,
    k: int,
    max_km: float = math.inf,
    by: Sequence[str] = (),
) -> DataFrame:
    """Pair each distinct location with every candidate (``other``) that may be in its k nearest.

    Each location probes cubes about as wide as its search radius, so it joins a similar number of
    candidates in dense and sparse areas, and a dense cube is probed only by the few locations in
    the sparse area around it. Candidates are indexed only at the cube sizes in use. Candidates
    with identical coordinates are pruned to the first k by id, as the rest can never rank in the
    top k.
    """
    rank = (
        row_number()
        .over(Window.partitionBy(*by, *LOCATION_KEY).orderBy("id"))
        .alias("place")
    )
    pruned_df = candidates.select("id", *by, *LOCATION_KEY, rank).filter(
        col("place") <= k
    )
    pruned_df = pruned_df.withColumns(cartesian())
    locations = points.select(*by, *LOCATION_KEY).distinct().withColumns(cartesian())
    max_distance_m = min(max_km * 1000, 2 * EARTH_RADIUS_M)
    locations = materialize(
        _with_search_radius(locations, pruned_df, k, max_distance_m, by)
    )
    sides = [row.side for row in locations.select("side").distinct().collect()]
    probes = explode_to_nearby_cubes(locations, "radius", "side")
    indexed_df = _explode_cube_levels(pruned_df, sides)
    join_keys = [*by, "side", *CUBE_KEY]
    if 1 in sides:
        probes, indexed_df = _split_dense_cubes(probes, indexed_df, k, join_keys)
        join_keys += ["box", "is_tied"]
    keyed_candidates = indexed_df.select(
        *join_keys, struct("id", *LOCATION_KEY, *AXES).alias("other")
    )
    return probes.join(keyed_candidates.hint("merge"), join_keys)


def nearest_to_locations(
    points: DataFrame,
    candidates: DataFrame,
    k: int,
    max_km: float = math.inf,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the k nearest candidates for each distinct location, at any distance by default.

    Candidates must have an ``id`` and match the location on the ``by`` columns. ``nearest`` is an
    array of ``(metres, id, distance_km)`` sorted by distance in whole metres, then id.
    """
    distance_window = Window.partitionBy(*by, *LOCATION_KEY).orderBy("metres", "id")
    return (
        candidate_pairs(points, candidates, k, max_km, by)
        .filter(vector_length("{axis} - other.{axis}") <= col("radius"))
        .select(
            *by,
            *LOCATION_KEY,
            "other.id",
            distance_km(*LOCATION_KEY, "other.latitude", "other.longitude").alias(
                "distance_km"
            ),
        )
        .filter(col("distance_km") <= max_km)
        .withColumn("metres", expr("floor(distance_km * 1000 + 0.5)"))
        .withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= k)
        .groupBy(*by, *LOCATION_KEY)
        .agg(
            expr("sort_array(collect_list(struct(metres, id, distance_km))) AS nearest")
        )
    )


def nearest_neighbors(
    points: DataFrame, k: int, max_km: float = math.inf, by: Sequence[str] = ()
) -> DataFrame:
    """Return each point's k nearest neighbours, excluding the point itself.

    The output columns are ``(*by, id, neighbor_rank, neighbor_id, distance_km)``.
    """
    nearest_df = materialize(nearest_to_locations(points, points, k + 1, max_km, by))
    neighbors = expr(f"slice(filter(nearest, other -> other.id != id), 1, {k})")
    return (
        points.join(nearest_df, [*by, *LOCATION_KEY])
        .select(*by, "id", posexplode(neighbors).alias("place", "other"))
        .selectExpr(
            *by,
            "id",
            "place + 1 AS neighbor_rank",
            "other.id AS neighbor_id",
            "other.distance_km",
        )
    )


def grid_points_within(points: DataFrame, radius_km: float) -> DataFrame:
    """Pair each point with every half-degree grid point within the radius, adding ``distance_km``.

    A grid point's coordinates in degrees are ``(lat_index / 2, lon_index / 2)``.
    """
    steps = GRID_STEPS_PER_DEGREE
    radius_deg = math.degrees(radius_km / EARTH_RADIUS_KM)
    grid_rows = (
        f"sequence(greatest(floor((latitude - {radius_deg}) * {steps}), {-90 * steps}),"
        f" least(ceil((latitude + {radius_deg}) * {steps}), {90 * steps}))"
    )
    # A search circle that contains a pole spans all longitudes.
    lon_delta = f"degrees(asin(sin(radians({radius_deg})) / cos(radians(latitude))))"
    grid_columns = (
        f"if(abs(latitude) + {radius_deg} >= 90, sequence(1L, {360 * steps}), sequence("
        f"floor((longitude - {lon_delta}) * {steps}), ceil((longitude + {lon_delta}) * {steps})))"
    )
    wrapped_index = f"pmod(grid_column + {180 * steps}, {360 * steps}) - {180 * steps}"
    return (
        points.selectExpr("*", f"explode({grid_columns}) AS grid_column")
        .selectExpr("*", f"explode({grid_rows}) AS grid_row")
        .selectExpr(
            *points.columns,
            "int(grid_row) AS lat_index",
            f"int({wrapped_index}) AS lon_index",
        )
        .withColumn(
            "distance_km",
            distance_km(*LOCATION_KEY, f"lat_index / {steps}", f"lon_index / {steps}"),
        )
        .filter(col("distance_km") <= radius_km)
    )
