-- uses: response_elements
WITH entries AS (
    SELECT feed, response_id, fetched_at, unnest(json_keys(element)) AS json_key,
        unnest(json_type(element, '$.*')) AS kind
    FROM response_elements
    WHERE feed <> 'survey' OR element_no > 1
)
SELECT feed, json_key,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS record_count, count(DISTINCT response_id) AS response_count,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    CASE feed
        WHEN 'reading' THEN json_key IN ('CD_ESTACAO', 'DT_MEDICAO', 'CHUVA')
        WHEN 'survey' THEN json_key IN ('D1C', 'D1N', 'D2C', 'D2N', 'D3C', 'D4C', 'D4N', 'V', 'MN')
        ELSE json_key IN (
            'CD_ESTACAO', 'DC_NOME', 'SG_ESTADO', 'TP_ESTACAO', 'VL_LATITUDE', 'VL_LONGITUDE',
            'VL_ALTITUDE', 'DT_INICIO_OPERACAO', 'DT_FIM_OPERACAO', 'CD_SITUACAO', 'FL_CAPITAL',
            'CD_OSCAR', 'CD_DISTRITO', 'SG_ENTIDADE', 'CD_WSI')
    END AS is_loaded
FROM entries
GROUP BY ALL
