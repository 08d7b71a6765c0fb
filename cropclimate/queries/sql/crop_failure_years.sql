-- uses: exact_yields
SELECT now.year, state_code, crop_name, now.yield_ton_per_ha,
    avg(past.yield_ton_per_ha) FILTER (past.year >= now.year - 5) AS baseline_yield,
    count(*) FILTER (past.year >= now.year - 5) AS baseline_years,
    now.yield_ton_per_ha / baseline_yield AS yield_ratio,
    round(yield_ratio, 6) < 0.8 AS is_failure,
    now.yield_ton_per_ha - max(past.yield_ton_per_ha) > 1e-6 AS is_record
FROM exact_yields AS now JOIN exact_yields AS past USING (state_code, crop_name)
WHERE past.year < now.year
GROUP BY now.year, state_code, crop_name, now.yield_ton_per_ha
HAVING baseline_years >= 3
