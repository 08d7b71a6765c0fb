-- Station-days with their state, and the weight that makes each state's dates count equally.
-- uses: station_daily_rainfall, station_directory
SELECT station_daily_rainfall.*, state_code,
    1 / count(*) OVER (PARTITION BY state_code, rain_date) AS weight
FROM station_daily_rainfall JOIN station_directory USING (cd_estacao)
WHERE state_code IS NOT NULL
