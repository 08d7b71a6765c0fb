-- uses: distinct_readings, station_directory
SELECT state_code, rain_date, count(*) AS readings, count(DISTINCT cd_estacao) AS stations,
    sum(precip_mm) / stations AS mean_station_mm, max(precip_mm) AS max_reading_mm
FROM distinct_readings JOIN station_directory USING (cd_estacao)
WHERE state_code IS NOT NULL
GROUP BY state_code, rain_date
