-- uses: ingest_farm_survey
WITH stored AS (
    SELECT tabela, uf_cod, variavel_cod, ano, produto_cod, true AS was_stored,
        first(figure ORDER BY loaded_at DESC, figure DESC) AS old_valor
    FROM (SELECT *, if(isfinite(valor), valor, NULL) AS figure FROM raw_ibge_pam)
    GROUP BY ALL
), incoming AS (
    SELECT tabela, uf_cod, variavel_cod, ano, produto_cod, max(valor) AS new_valor
    FROM ingest_farm_survey
    WHERE uf_cod || variavel_cod || ano || produto_cod IS NOT NULL
    GROUP BY ALL
)
SELECT tabela, uf_cod, variavel_cod, ano, produto_cod, old_valor, new_valor,
    CASE WHEN was_stored IS NULL THEN 'added' WHEN old_valor IS NULL THEN 'filled'
        WHEN new_valor IS NULL THEN 'withdrawn' ELSE 'revised' END AS change_kind
FROM incoming LEFT JOIN stored USING (tabela, uf_cod, variavel_cod, ano, produto_cod)
WHERE was_stored IS NULL OR old_valor IS DISTINCT FROM new_valor
