-- uses: fct_annual_production, keyed_harvest
WITH loads AS (
    SELECT year, state_code, crop_name,
        min(loaded_at) < TIMESTAMPTZ '2024-01-01 00:00:00+00' AS in_first_build,
        max(loaded_at) >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AS in_increment
    FROM keyed_harvest
    WHERE producao_mil_ton > 0
    GROUP BY ALL
)
SELECT fact.*, CASE
    WHEN NOT in_first_build THEN 'inserted'
    WHEN in_increment THEN 'updated'
    WHEN lag(in_increment) OVER (PARTITION BY state_code, crop_name ORDER BY year) THEN 'shifted'
    ELSE 'untouched' END AS refresh_action
FROM fct_annual_production AS fact JOIN loads USING (year, state_code, crop_name)
