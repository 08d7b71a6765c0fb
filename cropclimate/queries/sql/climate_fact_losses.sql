-- uses: dated_readings, stated_listings, stg_climate_by_state, fct_annual_climate
WITH fates AS (
    SELECT year, cd_estacao, CASE
        WHEN precip_mm IS NULL OR NOT isfinite(precip_mm) THEN 'no_value'
        WHEN year IS NULL THEN 'no_year'
        WHEN NOT EXISTS (FROM raw_weather_station AS s WHERE s.cd_estacao = r.cd_estacao)
            THEN 'unknown_station'
        WHEN NOT EXISTS (FROM stated_listings AS s WHERE s.cd_estacao = r.cd_estacao)
            THEN 'no_state'
        WHEN NOT EXISTS (
            FROM stated_listings AS s JOIN stg_climate_by_state AS c USING (state_code)
            WHERE s.cd_estacao = r.cd_estacao AND c.year = r.year) THEN 'no_start_that_year'
        WHEN NOT EXISTS (
            FROM stated_listings AS s JOIN fct_annual_climate AS c USING (state_code)
            WHERE s.cd_estacao = r.cd_estacao AND c.year = r.year) THEN 'not_in_dimensions'
        ELSE 'in_fact' END AS fate
    FROM dated_readings AS r
)
SELECT year, fate, count(*) AS reading_count, count(DISTINCT cd_estacao) AS station_codes
FROM fates
GROUP BY ALL
