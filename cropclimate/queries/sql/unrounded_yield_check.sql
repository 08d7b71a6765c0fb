-- uses: finite_harvest
SELECT produto, safra, uf, producao_mil_ton / nullif(area_plantada_mil_ha, 0) AS yield_ton_per_ha,
    produtividade_kg_ha / 1000 AS reported_ton_per_ha,
    CASE abs(yield_ton_per_ha - reported_ton_per_ha) <= 0.05 * abs(yield_ton_per_ha)
        WHEN true THEN 'match' WHEN false THEN 'mismatch' ELSE 'unknown' END AS verdict
FROM finite_harvest
