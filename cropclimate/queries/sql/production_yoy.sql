-- The yield goes through text so that halves round as written: 1.005 gives 1.01.
-- uses: stg_production
SELECT year, state_code, crop_name, harvested_area_ha, production_ton,
    if(harvested_area_ha > 0,
        round((production_ton / harvested_area_ha)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE,
        NULL) AS yield_ton_per_ha,
    production_ton - lag(production_ton) OVER series AS yoy_change
FROM stg_production
WHERE year IS NOT NULL AND state_code IS NOT NULL AND crop_name IS NOT NULL
WINDOW series AS (PARTITION BY state_code, crop_name ORDER BY year)
