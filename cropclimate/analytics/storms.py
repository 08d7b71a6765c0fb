"""Detect storms as connected components of heavy-rain days in space and time.

Gauges are binned into half-degree grid cells, so the graph scales with the area and days covered
rather than the number of gauges, and each node has at most 26 neighbours.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    pmod,
    struct,
)

from cropclimate.analytics.stations import get_station_coordinates
from cropclimate.operators.components import connected_components
from cropclimate.operators.spatial import GRID_STEPS_PER_DEGREE
from cropclimate.sources.scratch import materialize

_GRID_COLUMNS = 360 * GRID_STEPS_PER_DEGREE
# Edges are undirected, so only one of each pair of opposite (day, row, column) offsets is needed.
_FORWARD_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def _node_id(
    day_offset: int = 0, row_offset: int = 0, column_offset: int = 0
) -> Column:
    """Return the ID of the cell-day at the given offsets. Grid columns wrap at the date line."""
    day_row_sql = f"bigint(unix_date(rain_date) + {day_offset}) * {_GRID_COLUMNS} + grid_row + {row_offset}"
    return expr(
        f"({day_row_sql}) * {_GRID_COLUMNS} + pmod(grid_column + {column_offset}, {_GRID_COLUMNS})"
    )


def storm_footprints(
    daily: DataFrame, directory: DataFrame, heavy_mm: float = 50
) -> DataFrame:
    """Return one row per storm with its date range, extent and peak station-day.

    A storm is a connected component of cell-days in which at least one gauge reaches ``heavy_mm``.
    Cell-days are connected if they share a side or corner on the same or an adjacent day.
    """
    peak_sort_key = struct((-col("rain_mm")).alias("lack"), "rain_date", "cd_estacao")
    cell_columns = {
        "grid_row": floor(col("latitude") * GRID_STEPS_PER_DEGREE),
        "grid_column": pmod(
            floor(col("longitude") * GRID_STEPS_PER_DEGREE), _GRID_COLUMNS
        ),
    }
    cell_days = materialize(
        daily.filter(col("rain_mm") >= heavy_mm)
        .join(
            get_station_coordinates(directory).withColumns(cell_columns), "cd_estacao"
        )
        .groupBy("rain_date", *cell_columns)
        .agg(count("*").alias("station_days"), F.min(peak_sort_key).alias("peak"))
        .withColumn("node", _node_id())
    )
    neighbor_id = explode(array(*(_node_id(*offset) for offset in _FORWARD_OFFSETS)))
    candidate_edges = cell_days.select(col("node").alias("a"), neighbor_id.alias("b"))
    edges = candidate_edges.join(cell_days.selectExpr("node AS b"), "b", "semi")
    return (
        cell_days.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("storm"))
        .agg(
            F.min("peak").cd_estacao.alias("peak_station"),
            F.min("peak").rain_date.alias("peak_date"),
            (-F.min("peak").lack).alias("peak_mm"),
            F.min("rain_date").alias("start_date"),
            F.max("rain_date").alias("end_date"),
            count("*").alias("cell_days"),
            F.sum("station_days").alias("station_days"),
        )
        .drop("storm")
    )
