-- uses: keyed_harvest
WITH estimated AS (
    SELECT produto, safra, state_code, loaded_at, max(producao_mil_ton) AS estimate,
        abs(estimate - lag(estimate) OVER (
            PARTITION BY produto, safra, state_code ORDER BY loaded_at)) AS step
    FROM keyed_harvest
    WHERE producao_mil_ton > 0 AND produto || safra || uf IS NOT NULL
    GROUP BY produto, safra, state_code, loaded_at
)
SELECT produto, safra, state_code AS uf, count(*) AS estimates,
    arg_min(estimate, loaded_at) AS first_mil_ton, arg_max(estimate, loaded_at) AS latest_mil_ton,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS latest_loaded_at,
    latest_mil_ton / first_mil_ton AS revision_ratio, max(step) AS largest_step_mil_ton
FROM estimated
GROUP BY produto, safra, state_code
HAVING count(*) > 1
