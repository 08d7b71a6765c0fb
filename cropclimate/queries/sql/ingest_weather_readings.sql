-- uses: stream_reading_ingest, response_elements, ingest_weather_stations
SELECT cd_estacao, measurement_date, precip_mm
FROM stream_reading_ingest
WHERE response_id IN (
    SELECT response_id
    FROM response_elements
    WHERE is_newest AND data_inicio = '2020-01-01' AND data_fim = '2024-12-31'
        AND cd_estacao IN (SELECT cd_estacao FROM ingest_weather_stations)
)
