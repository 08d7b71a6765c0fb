SELECT cd_estacao, loaded_at AS silent_from,
    lead(loaded_at) OVER (PARTITION BY cd_estacao ORDER BY loaded_at) AS resumed_at,
    (epoch_us(coalesce(resumed_at, newest_load)) - epoch_us(loaded_at)) / 3600e6 AS silent_hours
FROM (SELECT DISTINCT cd_estacao, loaded_at FROM raw_weather_measurement),
    (SELECT max(loaded_at) AS newest_load FROM raw_weather_measurement)
WHERE cd_estacao IS NOT NULL
QUALIFY silent_hours > 192
