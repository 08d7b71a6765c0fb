-- uses: exact_yields
SELECT now.year, state_code, crop_name, now.production_ton - past.production_ton AS change_ton,
    change_ton / past.production_ton AS growth_rate,
    (now.harvested_area_ha - past.harvested_area_ha) * past.yield_ton_per_ha AS area_effect_ton,
    (now.yield_ton_per_ha - past.yield_ton_per_ha) * now.harvested_area_ha AS yield_effect_ton
FROM exact_yields AS now JOIN exact_yields AS past USING (state_code, crop_name)
WHERE past.year = now.year - 1
