-- uses: stream_reading_ingest
WITH newest AS (
    SELECT cd_estacao, measurement_date, precip_mm, fetched_at AS loaded_at, response_id
    FROM stream_reading_ingest
    WHERE cd_estacao IS NOT NULL AND measurement_date IS NOT NULL
    QUALIFY 1 = rank() OVER (
        PARTITION BY cd_estacao, measurement_date ORDER BY fetched_at DESC, response_id DESC)
), winning AS (
    SELECT newest.*
    FROM newest ANTI JOIN raw_weather_measurement AS stored
        ON stored.cd_estacao = newest.cd_estacao
        AND stored.measurement_date = newest.measurement_date
        AND stored.loaded_at >= newest.loaded_at
)
SELECT * FROM winning
UNION ALL
SELECT *, NULL FROM raw_weather_measurement ANTI JOIN winning USING (cd_estacao, measurement_date)
