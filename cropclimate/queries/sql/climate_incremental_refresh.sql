-- uses: stg_climate_by_state, stated_listings, dated_readings
WITH early_listings AS (
    SELECT * FROM stated_listings WHERE loaded_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'
), early_counts AS (
    SELECT state_code, start_year AS year, count(cd_estacao) AS previous_station_count
    FROM early_listings
    GROUP BY ALL
), early_rain AS (
    SELECT state_code, year, avg(precip_mm) AS previous_avg_precip_mm
    FROM dated_readings JOIN early_listings USING (cd_estacao)
    WHERE isfinite(precip_mm) AND dated_readings.loaded_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'
    GROUP BY ALL
)
SELECT *
FROM stg_climate_by_state
LEFT JOIN (FROM early_counts LEFT JOIN early_rain USING (state_code, year)) USING (state_code, year)
