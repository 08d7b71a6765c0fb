-- The great-circle distance between every two placed stations.
-- uses: station_directory
SELECT a.cd_estacao, b.cd_estacao AS neighbor_code,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS distance_km
FROM station_directory AS a JOIN station_directory AS b ON a.cd_estacao <> b.cd_estacao
WHERE a.latitude IS NOT NULL AND b.latitude IS NOT NULL
