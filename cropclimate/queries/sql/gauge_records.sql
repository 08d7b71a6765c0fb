-- The placed stations that have observed days, with the first and last of them.
-- uses: station_daily_rainfall, station_directory
SELECT cd_estacao, min(rain_date) AS first_date, max(rain_date) AS last_date
FROM station_daily_rainfall JOIN station_directory USING (cd_estacao)
WHERE latitude IS NOT NULL
GROUP BY ALL
