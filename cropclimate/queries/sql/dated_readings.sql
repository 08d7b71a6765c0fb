-- Every raw reading with the year and the date that its text gives, and whether it is valid.
SELECT *, try_cast(regexp_extract(measurement_date, '^\d{4}') AS BIGINT) AS year,
    try_cast(regexp_extract(measurement_date, '^(19|20)\d\d-\d\d-\d\d') AS DATE) AS rain_date,
    rain_date IS NOT NULL AND cd_estacao IS NOT NULL AND precip_mm BETWEEN 0 AND 500 AS is_valid
FROM raw_weather_measurement
