-- uses: distinct_readings
SELECT cd_estacao, rain_date, count(*) AS readings, max(precip_mm) AS max_reading_mm,
    round(sum(precip_mm), 3) AS rain_mm
FROM distinct_readings
GROUP BY ALL
