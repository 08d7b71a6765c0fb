-- uses: main_crops
WITH crop_labels AS (
    SELECT source, raw_label, count(*) AS row_count,
        regexp_replace(lower(raw_label), '[\s\pZ]*\([^)\n]*\)', '', 'g') AS unremarked,
        regexp_replace(unremarked, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS bare
    FROM (
        SELECT 'harvest' AS source, produto AS raw_label FROM raw_crop_harvest
        UNION ALL SELECT 'survey', produto_nome FROM raw_ibge_pam
    )
    GROUP BY source, raw_label
)
SELECT source, raw_label, coalesce(main_name, bare) AS crop_name,
    main_name IS NOT NULL AS is_main_crop, row_count
FROM crop_labels LEFT JOIN main_crops ON starts_with(bare, prefix)
