"""Weather station directory, annual operating counts, nearest neighbours and site clustering."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lead, when

from cropclimate.functions.dates import leading_date
from cropclimate.functions.states import state_code_or_null, normalize_state_code
from cropclimate.functions.text import clean_code, lookup
from cropclimate.operators import proximity, spatial
from cropclimate.operators.components import connected_components
from cropclimate.operators.merges import newest_listings
from cropclimate.sources.scratch import materialize

# Upper-cased catalog values for the two station types and for active status.
STATION_KINDS = {
    "T": "automatic",
    "AUTOMATICA": "automatic",
    "M": "manual",
    "CONVENCIONAL": "manual",
}
ACTIVE_STATUSES = ("ATIVA", "OPERANTE")


def station_directory(stations: DataFrame, with_altitude: bool = False) -> DataFrame:
    """Build one typed row per station from its latest listing. Invalid values become null."""
    has_valid_coordinates = expr(
        "abs(vl_latitude) <= 90 AND abs(vl_longitude) <= 180"
        " AND (vl_latitude != 0 OR vl_longitude != 0)"
    )
    return newest_listings(stations).select(
        "cd_estacao",
        state_code_or_null(normalize_state_code("sg_estado")).alias("state_code"),
        lookup(STATION_KINDS, clean_code("tp_estacao")).alias("station_kind"),
        clean_code("cd_situacao")
        .isin(*ACTIVE_STATUSES)
        .eqNullSafe(True)
        .alias("is_active"),
        when(has_valid_coordinates, col("vl_latitude")).alias("latitude"),
        when(has_valid_coordinates, col("vl_longitude")).alias("longitude"),
        leading_date("dt_inicio_operacao").alias("start_date"),
        leading_date("dt_fim_operacao").alias("end_date"),
        "listings",
        *([col("vl_altitude").alias("altitude_m")] if with_altitude else []),
    )


def get_station_states(directory: DataFrame) -> DataFrame:
    """Return ``(cd_estacao, state_code)`` for stations with a known state."""
    return directory.filter("state_code IS NOT NULL").select("cd_estacao", "state_code")


def get_station_coordinates(directory: DataFrame) -> DataFrame:
    """Return ``(cd_estacao, latitude, longitude)`` for stations with known coordinates."""
    return directory.filter("latitude IS NOT NULL").select(
        "cd_estacao", *spatial.LOCATION_KEY
    )


def count_operating_by_year(directory: DataFrame) -> DataFrame:
    """Count the stations operating, opened and closed per state and year.

    Opening and closing events are aggregated per state and year first, so operating counts come
    from cumulative sums over a small number of rows.
    """
    events = materialize(
        directory.filter(
            "state_code IS NOT NULL AND start_date <= coalesce(end_date, start_date)"
        )
        .selectExpr(
            "state_code",
            "station_kind <=> 'automatic' AS is_automatic",
            "stack(2, start_date, true, end_date, false) AS (date, opens)",
        )
        .filter("date IS NOT NULL")
        .groupBy("state_code", expr("bigint(year(date)) AS event_year"))
        .agg(
            expr("count_if(opens) AS opened"),
            expr("count_if(NOT opens) AS closed"),
            expr("count_if(opens AND is_automatic) AS automatic_opened"),
            expr("count_if(NOT opens AND is_automatic) AS automatic_closed"),
        )
    )
    state_window = Window.partitionBy("state_code").orderBy("event_year")
    last_year = events.agg(F.max("event_year")).scalar()
    return (
        events.withColumns(
            {
                "left_open": expr("sum(opened - closed)").over(state_window),
                "automatic_left": expr("sum(automatic_opened - automatic_closed)").over(
                    state_window
                ),
                "quiet_until": coalesce(
                    lead("event_year").over(state_window) - 1, last_year
                ),
            }
        )
        .selectExpr("*", "explode(sequence(event_year, quiet_until)) AS year")
        .selectExpr("*", "int(year = event_year) AS has_events")
        .selectExpr(
            "state_code",
            "year",
            "left_open + has_events * closed AS operating",
            "automatic_left + has_events * automatic_closed AS automatic_operating",
            "has_events * opened AS opened",
            "has_events * closed AS closed",
        )
    )


def find_nearest_stations(
    directory: DataFrame, k: int = 5, max_km: float = math.inf
) -> DataFrame:
    """Find the k nearest neighbours of each station with known coordinates.

    Neighbours are ranked by distance in whole metres, with ties broken by station code.
    """
    points = materialize(
        get_station_coordinates(directory).withColumnRenamed("cd_estacao", "id")
    )
    return spatial.nearest_neighbors(points, k, max_km).toDF(
        "cd_estacao", "neighbor_rank", "neighbor_code", "distance_km"
    )


def cluster_station_sites(directory: DataFrame, link_m: float = 300) -> DataFrame:
    """Group stations into physical sites by single-linkage clustering within ``link_m`` metres."""
    stations = materialize(
        proximity.with_clique(
            directory.select("cd_estacao", "start_date", *spatial.LOCATION_KEY), link_m
        )
    )
    geolocated = stations.filter("clique IS NOT NULL")
    components = connected_components(proximity.clique_links(geolocated, link_m)).toDF(
        "clique", "site"
    )
    site_id = coalesce("site", "clique")
    members = geolocated.join(components, "clique", "left").withColumn("site", site_id)
    sites = members.groupBy("site").agg(
        F.min("cd_estacao").alias("site_code"),
        count("*").alias("site_stations"),
        F.min("start_date").alias("site_start_date"),
    )
    singletons = stations.filter("clique IS NULL").selectExpr(
        "cd_estacao",
        "cd_estacao AS site_code",
        "1L AS site_stations",
        "start_date AS site_start_date",
    )
    return (
        members.join(materialize(sites), "site")
        .select(*singletons.columns)
        .union(singletons)
    )
