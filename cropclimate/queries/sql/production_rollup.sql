-- uses: fct_annual_production
SELECT decade, CASE grouping(region, state_code) WHEN 0 THEN 'state' WHEN 1 THEN 'region'
        ELSE 'country' END AS geo_level,
    region, state_code, crop_name, count(*) AS fact_rows, sum(production_ton) AS production_ton,
    sum(harvested_area_ha) FILTER (harvested_area_ha > 0) AS area_ha,
    sum(production_ton) FILTER (harvested_area_ha > 0) / area_ha AS yield_ton_per_ha
FROM fct_annual_production
GROUP BY decade, ROLLUP (region, state_code), ROLLUP (crop_name)
