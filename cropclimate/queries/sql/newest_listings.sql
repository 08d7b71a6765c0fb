-- Each station's newest raw catalog row.
SELECT DISTINCT ON (cd_estacao) *, count(*) OVER (PARTITION BY cd_estacao) AS listings
FROM (
    SELECT * REPLACE (
        if(isfinite(vl_latitude), vl_latitude, NULL) AS vl_latitude,
        if(isfinite(vl_longitude), vl_longitude, NULL) AS vl_longitude,
        if(isfinite(vl_altitude), vl_altitude, NULL) AS vl_altitude)
    FROM raw_weather_station
    WHERE cd_estacao IS NOT NULL
)
ORDER BY loaded_at DESC, COLUMNS(*) DESC
