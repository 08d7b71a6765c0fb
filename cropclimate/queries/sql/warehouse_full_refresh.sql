-- uses: fct_annual_production, fct_annual_climate
SELECT 'stg_production' AS table_name, 'staging' AS layer, count(*) AS row_count,
    min(year) AS first_year, max(year) AS last_year, sum(production_ton) AS production_ton,
    NULL::BIGINT AS station_count
FROM stg_production
UNION ALL
SELECT 'stg_climate_by_state', 'staging', count(*), min(year), max(year), NULL,
    sum(station_count)::BIGINT
FROM stg_climate_by_state
UNION ALL SELECT 'dim_state', 'gold', count(*), NULL, NULL, NULL, NULL FROM dim_state
UNION ALL SELECT 'dim_crop', 'gold', count(*), NULL, NULL, NULL, NULL FROM dim_crop
UNION ALL SELECT 'dim_time', 'gold', count(*), min(year), max(year), NULL, NULL FROM dim_time
UNION ALL
SELECT 'fct_annual_production', 'gold', count(*), min(year), max(year), sum(production_ton), NULL
FROM fct_annual_production
UNION ALL
SELECT 'fct_annual_climate', 'gold', count(*), min(year), max(year), NULL,
    sum(station_count)::BIGINT
FROM fct_annual_climate
