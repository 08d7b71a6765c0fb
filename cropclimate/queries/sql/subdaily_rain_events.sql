-- uses: stream_reading_ingest, response_elements
WITH sent AS (
    SELECT reading.*, (element -> 'HR_MEDICAO')::VARCHAR AS hour_text,
        try_cast(regexp_extract(measurement_date, '^(19|20)\d\d-\d\d-\d\d') AS DATE) AS rain_date
    FROM stream_reading_ingest reading JOIN response_elements USING (response_id, element_no)
    WHERE feed = 'reading'
), kept AS (
    SELECT cd_estacao, precip_mm, epoch(rain_date) + try_cast(hour_text[2:3] AS INTEGER) * 3600
        + try_cast(hour_text[4:5] AS INTEGER) * 60 AS instant
    FROM sent
    WHERE rain_date IS NOT NULL AND cd_estacao IS NOT NULL AND precip_mm BETWEEN 0 AND 500
        AND regexp_full_match(hour_text, '"([01]\d|2[0-3])[0-5]\d"')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cd_estacao, instant ORDER BY fetched_at DESC, response_id DESC, element_no DESC)
), spaced AS (
    SELECT *, instant - lag(instant) OVER (PARTITION BY cd_estacao ORDER BY instant) AS since
    FROM kept
), wet AS (
    SELECT *, instant - lag(instant) OVER (PARTITION BY cd_estacao ORDER BY instant) AS pause
    FROM spaced WHERE precip_mm > 0
), numbered AS (
    SELECT *, count(*) FILTER (pause > 21600) OVER (PARTITION BY cd_estacao ORDER BY instant) AS run
    FROM wet
)
SELECT cd_estacao, to_timestamp(min(instant)) AS started_at, to_timestamp(max(instant)) AS ended_at,
    count(*) AS wet_readings, sum(precip_mm) AS rain_mm,
    max(precip_mm * 3600 / since) FILTER (since <= 86400) AS peak_mm_per_hour
FROM numbered
GROUP BY cd_estacao, run
