-- The catalog rows that name a state, with state code and start year.
SELECT *, upper(regexp_replace(sg_estado, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS state_code,
    try_cast(regexp_extract(dt_inicio_operacao, '^\d{4}') AS BIGINT) AS start_year
FROM raw_weather_station
WHERE sg_estado <> ''
