-- uses: distinct_readings
SELECT cd_estacao, rain_date + later AS end_date, round(sum(precip_mm), 3) AS rain_mm,
    count(*) AS readings
FROM distinct_readings, (VALUES (0), (1), (2)) AS offsets (later)
GROUP BY 1, 2
HAVING rain_mm >= 100
