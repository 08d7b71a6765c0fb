-- uses: production_yoy, crop_failure_years, state_season_rainfall
SELECT year, crop_name, sum(production_ton) AS covered_ton, count(*) FILTER (is_dry) AS dry_states,
    coalesce(sum(production_ton) FILTER (is_dry), 0) AS exposed_ton,
    exposed_ton / covered_ton AS exposed_share,
    coalesce(sum(shortfall) FILTER (is_dry AND shortfall > 0), 0) AS shortfall_ton
FROM (
    SELECT year, crop_name, production_ton, round(rain_ratio, 6) < 0.8 AS is_dry,
        baseline_yield * harvested_area_ha - production_ton AS shortfall
    FROM production_yoy
    JOIN state_season_rainfall USING (year, state_code)
    LEFT JOIN crop_failure_years USING (year, state_code, crop_name)
    WHERE rain_ratio IS NOT NULL
)
GROUP BY year, crop_name
