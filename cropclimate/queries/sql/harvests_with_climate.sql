-- The production fact with the climate fact's station count and mean rain.
-- uses: fct_annual_production, fct_annual_climate
SELECT fact.*, station_count, avg_precip_mm
FROM fct_annual_production AS fact LEFT JOIN fct_annual_climate USING (year, state_code)
