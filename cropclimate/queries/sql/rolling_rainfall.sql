-- uses: station_daily_rainfall
SELECT cd_estacao, rain_date, round(sum(rain_mm) OVER last_7, 3) AS rain_7d_mm,
    round(sum(rain_mm) OVER last_30, 3) AS rain_30d_mm,
    round(sum(rain_mm) OVER last_90, 3) AS rain_90d_mm, count(*) OVER last_7 AS days_7d,
    count(*) OVER last_30 AS days_30d, count(*) OVER last_90 AS days_90d,
    rain_date - max(if(rain_mm >= 1, rain_date, NULL)) OVER record AS days_since_wet
FROM station_daily_rainfall
WINDOW record AS (PARTITION BY cd_estacao ORDER BY rain_date),
    last_7 AS (record RANGE INTERVAL 6 DAYS PRECEDING),
    last_30 AS (record RANGE INTERVAL 29 DAYS PRECEDING),
    last_90 AS (record RANGE INTERVAL 89 DAYS PRECEDING)
