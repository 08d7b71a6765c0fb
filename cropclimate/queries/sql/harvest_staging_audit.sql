-- uses: keyed_harvest
WITH fates AS (
    SELECT *, CASE
        WHEN producao_mil_ton IS NULL THEN 'no_production'
        WHEN producao_mil_ton <= 0 THEN 'not_positive'
        WHEN safra IS NOT NULL AND year IS NULL THEN 'bad_season'
        WHEN produto || safra || uf IS NULL THEN 'null_key'
        ELSE 'in_fact' END AS fate,
        row_number() OVER (
            PARTITION BY fate, produto, safra, state_code ORDER BY producao_mil_ton DESC) AS place
    FROM keyed_harvest
)
SELECT crop_name, fate, count(*) AS row_count, sum(1000 * producao_mil_ton) AS production_ton,
    count(*) FILTER (place > 1) AS surplus_rows,
    sum(1000 * producao_mil_ton) FILTER (place = 1) AS single_count_ton
FROM fates
GROUP BY ALL
