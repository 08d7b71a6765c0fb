-- The observed days of each gauge's five nearest other gauges within 300 km.
-- uses: gauge_records, station_distances, station_daily_rainfall
WITH nearest AS (
    SELECT *
    FROM station_distances
    WHERE distance_km <= 300 AND cd_estacao IN (SELECT cd_estacao FROM gauge_records)
        AND neighbor_code IN (SELECT cd_estacao FROM gauge_records)
    QUALIFY 5 >= row_number() OVER (
        PARTITION BY cd_estacao ORDER BY round(distance_km * 1000), neighbor_code)
)
SELECT nearest.cd_estacao, rain_date, rain_mm AS neighbor_mm,
    1 / greatest(distance_km, 1) ** 2 AS weight
FROM nearest JOIN station_daily_rainfall AS d ON d.cd_estacao = neighbor_code
