-- uses: station_distances
SELECT cd_estacao,
    (row_number() OVER (PARTITION BY cd_estacao ORDER BY round(distance_km * 1000), neighbor_code))
        ::INTEGER AS neighbor_rank,
    neighbor_code, distance_km
FROM station_distances
QUALIFY neighbor_rank <= 5
