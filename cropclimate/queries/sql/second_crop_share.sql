-- uses: keyed_harvest
SELECT *, production_ton / sum(production_ton) OVER (PARTITION BY year, state_code, crop_name)
    AS share
FROM (
    SELECT year, state_code, crop_name,
        coalesce(try_cast(regexp_extract(produto, '([123])ª', 1) AS INTEGER), 0) AS planting,
        sum(1000 * producao_mil_ton) AS production_ton
    FROM keyed_harvest
    WHERE producao_mil_ton > 0 AND year IS NOT NULL AND state_code || crop_name IS NOT NULL
    GROUP BY ALL
)
QUALIFY max(planting) OVER (PARTITION BY crop_name) > 0
