-- uses: newest_listings, state_code_normalization
WITH cleaned AS (
    SELECT *, lower(regexp_replace(tp_estacao, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS kind,
        lower(regexp_replace(cd_situacao, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS status,
        abs(vl_latitude) <= 90 AND abs(vl_longitude) <= 180
            AND NOT (vl_latitude = 0 AND vl_longitude = 0) AS is_placed
    FROM newest_listings
)
SELECT cd_estacao, state_code,
    CASE WHEN kind IN ('t', 'automatica') THEN 'automatic'
        WHEN kind IN ('m', 'convencional') THEN 'manual' END AS station_kind,
    coalesce(status IN ('ativa', 'operante'), false) AS is_active,
    if(is_placed, vl_latitude, NULL) AS latitude, if(is_placed, vl_longitude, NULL) AS longitude,
    try_cast(regexp_extract(dt_inicio_operacao, '^(19|20)\d\d-\d\d-\d\d') AS DATE) AS start_date,
    try_cast(regexp_extract(dt_fim_operacao, '^(19|20)\d\d-\d\d-\d\d') AS DATE) AS end_date,
    listings
FROM cleaned LEFT JOIN state_code_normalization
    ON source = 'station' AND raw_value = sg_estado AND outcome IN ('name', 'code')
