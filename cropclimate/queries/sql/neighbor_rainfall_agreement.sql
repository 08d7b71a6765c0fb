-- uses: neighbor_days, station_daily_rainfall
SELECT cd_estacao, count(*) AS compared_days,
    if(max(rain_mm) > min(rain_mm) AND max(around) - min(around) > 1e-9, corr(rain_mm, around), NULL)
        AS correlation,
    sum(rain_mm) / nullif(sum(around), 0) AS catch_ratio,
    count(*) FILTER (rain_mm >= 30 AND wettest < 1) AS lone_storm_days
FROM station_daily_rainfall JOIN (
    SELECT cd_estacao, rain_date, avg(neighbor_mm) AS around, max(neighbor_mm) AS wettest
    FROM neighbor_days
    GROUP BY ALL
) USING (cd_estacao, rain_date)
GROUP BY cd_estacao
HAVING count(*) >= 60
