-- uses: station_monthly_rainfall, station_directory
WITH reached AS (
    SELECT cd_estacao, lat_index::INTEGER AS lat_index, lon_index::INTEGER AS lon_index,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(lat_index / 2 - latitude) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(lat_index / 2))
                * sin(radians(lon_index / 2 - longitude) / 2) ** 2))) AS km
    FROM station_directory, range(-180, 181) AS grid_rows (lat_index),
        range(-360, 360) AS grid_columns (lon_index)
    WHERE abs(lat_index / 2 - latitude) < 1
)
SELECT lat_index, lon_index, month_start, count(*) AS stations,
    sum(month_mm / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS rain_mm,
    min(km) AS nearest_km
FROM reached JOIN station_monthly_rainfall USING (cd_estacao)
WHERE km <= 75 AND month_mm IS NOT NULL
GROUP BY ALL
