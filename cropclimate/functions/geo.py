"""Distances and coordinates on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit

EARTH_RADIUS_KM = 6371
EARTH_RADIUS_M = EARTH_RADIUS_KM * 1000
AXES = "xyz"


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the haversine distance, given the names of coordinate columns in degrees."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return expr(f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1)))")


def inverse_distance_weight(km: Column | str) -> Column:
    """Return the inverse squared distance, treating distances below 1 km as 1 km."""
    return F.pow(greatest(km, lit(1.0)), -2)


def cartesian() -> dict[str, Column]:
    """Convert latitude and longitude to non-negative ``x``, ``y`` and ``z`` columns in metres.

    Euclidean distance is monotonic in great-circle distance, so a 3D grid finds neighbours
    equally well at the equator, the poles and the date line.
    """
    unit_vector = {
        "x": "cos(radians(latitude)) * cos(radians(longitude))",
        "y": "cos(radians(latitude)) * sin(radians(longitude))",
        "z": "sin(radians(latitude))",
    }
    return {
        axis: expr(f"({sql} + 1) * {EARTH_RADIUS_M}")
        for axis, sql in unit_vector.items()
    }


def vector_length(component_template: str) -> Column:
    """Compute a vector's Euclidean norm from a SQL template for its component on each axis."""
    sum_of_squares = " + ".join(
        f"pow({component_template.format(axis=axis)}, 2)" for axis in AXES
    )
    return expr(f"sqrt({sum_of_squares})")
