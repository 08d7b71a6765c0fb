"""Fixed-radius neighbour search that avoids enumerating all point pairs.

Points in a small enough grid cube are all within range of each other and form a *clique*. Only
links between cliques are needed, so each clique is a single node regardless of its point count.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, struct, xxhash64

from cropclimate.functions.geo import AXES, EARTH_RADIUS_M, cartesian, vector_length
from cropclimate.operators.common import union_by_name
from cropclimate.operators.cubes import (
    CUBE_KEY,
    bounding_box,
    with_cube_index,
    explode_to_nearby_cubes,
)
from cropclimate.sources.scratch import materialize

_CLIQUE_PAIR_KEY = ["clique_a", "clique_b"]
_MAX_DIRECT_COMPARISONS = 1024


def _chord_m(arc_m: float) -> float:
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def _clique_side_m(max_distance_m: float) -> float:
    return _chord_m(max_distance_m) / math.sqrt(3)


def with_clique(points: DataFrame, max_distance_m: float) -> DataFrame:
    """Add Cartesian ``x``, ``y``, ``z`` and a ``clique`` ID from latitude and longitude."""
    cube_size = _clique_side_m(max_distance_m)
    grid_width = math.ceil(2 * EARTH_RADIUS_M / cube_size) + 1
    if grid_width**3 >= 2**63:
        raise ValueError(
            f"a link distance of {max_distance_m} m is too short to number its cubes"
        )
    return (
        with_cube_index(points.withColumns(cartesian()), f"{cube_size}D")
        .withColumn(
            "clique", expr(f"(cube_x * {grid_width} + cube_y) * {grid_width} + cube_z")
        )
        .drop(*CUBE_KEY)
    )


def _bounding_boxes(points: DataFrame, parent: Column, box: Column) -> DataFrame:
    """Return the point count, bounding box and a sample point for each clique subdivision."""
    return points.groupBy("clique", parent.alias("parent"), box.alias("box")).agg(
        count("*").alias("spots"), F.min(struct(*AXES)).alias("sample"), *bounding_box()
    )


def _candidate_clique_pairs(points: DataFrame, radius: float) -> DataFrame:
    """Return candidate pairs ``(a, b)`` of cliques that may be close enough to be linked.

    The sample points of two linked cliques are at most ``3 * radius`` apart. Each search grid
    block fits a fixed number of cliques, which bounds the number of candidates per clique.
    """
    root = col("clique")
    cliques = _bounding_boxes(points, root, root).select(
        "sample.*", struct("*").alias("a")
    )
    block_size = f"{4 * radius}D"
    index = with_cube_index(cliques, block_size).select(*CUBE_KEY, col("a").alias("b"))
    probes = explode_to_nearby_cubes(cliques, f"{3 * radius}D", block_size)
    return probes.join(index.hint("merge"), CUBE_KEY).filter("a.clique < b.clique")


def _evaluate_box_pairs(pairs: DataFrame, radius: float) -> DataFrame:
    """Prune box pairs more than ``radius`` apart and flag those whose samples are in range."""
    gap = vector_length(
        "greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0)"
    )
    return pairs.filter(gap <= radius).select(
        col("a.clique").alias("clique_a"),
        col("a.box").alias("box_a"),
        col("b.clique").alias("clique_b"),
        col("b.box").alias("box_b"),
        expr("double(a.spots) * b.spots AS comparisons"),
        (vector_length("a.sample.{axis} - b.sample.{axis}") <= radius).alias(
            "is_linked"
        ),
    )


def _split_box_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Expand each box pair into all pairs ``(a, b)`` of their child boxes."""
    for side in "ab":
        key = [f"clique_{side}", f"box_{side}"]
        pairs = pairs.join(
            children.select("clique", "parent", struct("*")).toDF(*key, side), key
        )
    return pairs


def clique_links(points: DataFrame, max_distance_m: float) -> DataFrame:
    """Return the clique pairs ``(a, b)`` with points within ``max_distance_m`` of each other.

    ``points`` is the output of :func:`with_clique`. A pair is linked if its sample points are in
    range, and pruned if its bounding boxes are too far apart. Unresolved pairs are subdivided
    and re-evaluated; points are compared individually only once few remain in each box.
    """
    radius, cube_size = _chord_m(max_distance_m), _clique_side_m(max_distance_m)
    distinct_points = points.select("clique", *AXES).distinct()
    pairs = _candidate_clique_pairs(distinct_points, radius)
    box = col("clique")
    links = []
    while True:
        evaluated = materialize(_evaluate_box_pairs(pairs, radius))
        links.append(evaluated.filter("is_linked").select(*_CLIQUE_PAIR_KEY))
        unresolved = evaluated.join(links[-1], _CLIQUE_PAIR_KEY, "anti")
        comparisons = unresolved.agg(F.max("comparisons")).first()[0]
        if comparisons is None:
            return union_by_name(links).toDF("a", "b")
        cube_size /= 4
        cube_index = [floor(col(axis) / cube_size) for axis in AXES]
        parent = box
        box = xxhash64(
            *(AXES if comparisons <= _MAX_DIRECT_COMPARISONS else cube_index)
        )
        pairs = _split_box_pairs(
            unresolved, _bounding_boxes(distinct_points, parent, box)
        )
