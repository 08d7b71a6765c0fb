-- uses: states
WITH spellings AS (
    SELECT source, raw_value, count(*) AS row_count,
        nullif(regexp_replace(raw_value, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS trimmed
    FROM (
        SELECT 'harvest' AS source, uf AS raw_value FROM raw_crop_harvest
        UNION ALL SELECT 'station', sg_estado FROM raw_weather_station
        UNION ALL SELECT 'survey', uf_nome FROM raw_ibge_pam
    )
    GROUP BY ALL
)
SELECT source, raw_value, coalesce(state_code, upper(trimmed)) AS state_code,
    CASE WHEN trimmed IS NULL THEN 'rejected' WHEN state_name IS NOT NULL THEN 'name'
        WHEN upper(trimmed) IN (SELECT state_code FROM states) THEN 'code'
        ELSE 'unknown' END AS outcome,
    row_count
FROM spellings LEFT JOIN states ON lower(trimmed) = lower(state_name)
