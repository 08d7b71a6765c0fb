-- uses: stg_production, main_crops
SELECT DISTINCT crop_name, coalesce(main_label, 'Desconhecido') AS crop_label
FROM stg_production LEFT JOIN main_crops ON crop_name = main_name
