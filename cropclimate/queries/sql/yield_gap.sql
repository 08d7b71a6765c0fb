-- uses: exact_yields, states
SELECT year, state_code, crop_name, production_ton, yield_ton_per_ha,
    quantile_cont(yield_ton_per_ha, 0.9) OVER peers AS frontier_yield,
    yield_ton_per_ha / frontier_yield AS attainment,
    harvested_area_ha * greatest(yield_ton_per_ha, frontier_yield) AS potential_ton
FROM exact_yields SEMI JOIN states USING (state_code)
WINDOW peers AS (PARTITION BY crop_name, year)
QUALIFY count(*) OVER peers >= 5
