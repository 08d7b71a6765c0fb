-- uses: station_daily_rainfall
WITH days AS (
    SELECT *, year(rain_date) AS year,
        if(count(*) OVER last_5 = 5, sum(rain_mm) OVER last_5, NULL) AS five_day_mm,
        rain_date - (row_number() OVER (PARTITION BY cd_estacao, rain_mm >= 1 ORDER BY rain_date))
            ::INTEGER AS run
    FROM station_daily_rainfall
    WINDOW last_5 AS (
        PARTITION BY cd_estacao, year(rain_date) ORDER BY rain_date RANGE INTERVAL 4 DAYS PRECEDING)
), runs AS (
    SELECT *, count(*) FILTER (rain_mm >= 1) OVER (PARTITION BY cd_estacao, year, run) AS wet_run
    FROM days
), thresholds AS (
    SELECT cd_estacao, list_sort(list(rain_mm))[(95 * count(*) + 99) // 100] AS threshold
    FROM days
    WHERE rain_mm >= 1
    GROUP BY ALL
)
SELECT cd_estacao, year, count(*) AS days_observed, count(*) FILTER (rain_mm >= 1) AS wet_days,
    count(*) FILTER (rain_mm >= 20) AS heavy_days, max(rain_mm) AS max_1day_mm,
    first(rain_date ORDER BY rain_mm DESC, rain_date) AS max_1day_date,
    max(five_day_mm) AS max_5day_mm, max(wet_run) AS longest_wet_run,
    sum(if(rain_mm > threshold, rain_mm, 0)) AS very_wet_mm
FROM runs LEFT JOIN thresholds USING (cd_estacao)
GROUP BY cd_estacao, year
