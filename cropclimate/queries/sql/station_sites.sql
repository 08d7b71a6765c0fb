-- uses: station_distances, station_directory
WITH RECURSIVE links AS MATERIALIZED (
    SELECT cd_estacao, neighbor_code FROM station_distances WHERE distance_km <= 0.3
), reachable (cd_estacao, other) AS (
    SELECT cd_estacao, cd_estacao FROM station_directory
    UNION
    SELECT reachable.cd_estacao, neighbor_code FROM reachable JOIN links ON links.cd_estacao = other
)
SELECT reachable.cd_estacao, min(other) AS site_code, count(*) AS site_stations,
    min(start_date) AS site_start_date
FROM reachable JOIN station_directory ON station_directory.cd_estacao = other
GROUP BY ALL
