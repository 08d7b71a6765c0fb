-- uses: finite_harvest, workbook_rows
WITH candidates AS (
    SELECT * REPLACE (upper(regexp_replace(uf, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS uf),
        false AS is_incoming
    FROM finite_harvest
    UNION ALL
    SELECT * EXCLUDE (workbook_id, is_newest), true FROM workbook_rows WHERE is_newest
)
SELECT * EXCLUDE (loaded_at, is_incoming), loaded_at AS as_of,
    CASE WHEN bool_and(is_incoming) OVER (PARTITION BY produto, safra, uf) THEN 'inserted'
        WHEN is_incoming THEN 'updated' ELSE 'kept' END AS action
FROM candidates
WHERE produto IS NOT NULL AND safra IS NOT NULL AND uf IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY produto, safra, uf
    ORDER BY loaded_at DESC, is_incoming DESC, producao_mil_ton DESC, area_plantada_mil_ha DESC,
        produtividade_kg_ha DESC)
