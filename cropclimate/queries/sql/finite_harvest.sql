-- The raw harvest rows with NaN and infinite measures made null.
SELECT * REPLACE (
    if(isfinite(area_plantada_mil_ha), area_plantada_mil_ha, NULL) AS area_plantada_mil_ha,
    if(isfinite(produtividade_kg_ha), produtividade_kg_ha, NULL) AS produtividade_kg_ha,
    if(isfinite(producao_mil_ton), producao_mil_ton, NULL) AS producao_mil_ton)
FROM raw_crop_harvest
