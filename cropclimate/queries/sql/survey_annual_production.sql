-- uses: state_code_normalization, crop_name_normalization
WITH figures AS (
    SELECT tabela, produto_cod, uf_cod, try_cast(ano AS BIGINT) AS year, state_code, crop_name,
        loaded_at, if(isfinite(valor), valor, NULL) AS figure,
        CASE variavel_cod || ' in ' || unidade
            WHEN '109 in Hectares' THEN 'planted' WHEN '2313 in Hectares' THEN 'planted'
            WHEN '216 in Hectares' THEN 'harvested' WHEN '214 in Toneladas' THEN 'production'
            WHEN '112 in Quilogramas por Hectare' THEN 'yield' END AS measure
    FROM raw_ibge_pam
    LEFT JOIN state_code_normalization AS s
        ON s.source = 'survey' AND raw_value = uf_nome AND outcome IN ('name', 'code')
    LEFT JOIN crop_name_normalization AS c ON c.source = 'survey' AND raw_label = produto_nome
    WHERE produto_cod || uf_cod IS NOT NULL AND regexp_full_match(ano, '\d{4}')
        AND measure IS NOT NULL
), ranked AS (
    SELECT *, 1 = row_number() OVER (
        PARTITION BY tabela, produto_cod, uf_cod, year, measure
        ORDER BY loaded_at DESC, figure DESC) AS is_newest
    FROM figures
)
SELECT tabela, produto_cod, uf_cod, year, min(state_code) AS state_code,
    min(crop_name) AS crop_name,
    max(figure) FILTER (is_newest AND measure = 'planted') AS planted_area_ha,
    max(figure) FILTER (is_newest AND measure = 'harvested') AS harvested_area_ha,
    max(figure) FILTER (is_newest AND measure = 'production') AS production_ton,
    max(figure) FILTER (is_newest AND measure = 'yield') AS yield_kg_ha
FROM ranked
GROUP BY ALL
