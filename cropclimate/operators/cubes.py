"""A cubic grid index over ``x``, ``y`` and ``z`` that turns spatial joins into equi-joins.

Joins on exploded points need a shuffle hint, because Spark ignores exploded rows when estimating
whether a side is small enough to broadcast. Cube sizes and radii are SQL expressions, in metres.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cropclimate.functions.geo import AXES

CUBE_KEY = [f"cube_{axis}" for axis in AXES]


def with_cube_index(points: DataFrame, size: str) -> DataFrame:
    """Add the index of the cube containing each point, for cubes of edge length ``size``."""
    return points.selectExpr(
        "*", *(f"floor({axis} / {size}) AS cube_{axis}" for axis in AXES)
    )


def explode_to_nearby_cubes(points: DataFrame, radius: str, size: str) -> DataFrame:
    """Explode each point to one row per cube that may contain a point within ``radius``."""
    for axis in AXES:
        first = f"floor(({axis} - {radius}) / {size})"
        last = f"floor(({axis} + {radius}) / {size})"
        points = points.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS cube_{axis}"
        )
    return points


def bounding_box() -> list[Column]:
    """Return the bounding box aggregate expressions, ``min_x`` through ``max_z``."""
    return [
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in AXES
    ]
