-- uses: keyed_harvest
SELECT year, crop_name, state_code, sum(1000 * area_plantada_mil_ha) AS harvested_area_ha,
    sum(1000 * producao_mil_ton) AS production_ton
FROM keyed_harvest
WHERE producao_mil_ton > 0 AND (safra IS NULL OR year IS NOT NULL)
GROUP BY ALL
