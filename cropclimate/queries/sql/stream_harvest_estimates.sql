-- uses: keyed_harvest
SELECT year, crop_name, count(*) AS figures, count(DISTINCT state_code) AS states,
    sum(1000 * producao_mil_ton) AS production_ton
FROM (
    SELECT *
    FROM keyed_harvest
    WHERE year IS NOT NULL AND crop_name || state_code IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY produto, safra, state_code ORDER BY loaded_at DESC, producao_mil_ton DESC)
)
WHERE producao_mil_ton > 0
GROUP BY ALL
