-- uses: station_daily_rainfall
SELECT *, if(count(month_mm) OVER same_month >= 3, avg(month_mm) OVER same_month, NULL) AS normal_mm,
    month_mm / nullif(normal_mm, 0) AS normal_ratio
FROM (
    SELECT cd_estacao, month_start, count(*) AS days_observed,
        count(*) FILTER (rain_mm >= 1) AS wet_days, sum(rain_mm) AS observed_mm,
        if(days_observed >= 25, observed_mm / days_observed * day(last_day(month_start)), NULL)
            AS month_mm
    FROM (SELECT *, date_trunc('month', rain_date)::DATE AS month_start FROM station_daily_rainfall)
    GROUP BY cd_estacao, month_start
)
WINDOW same_month AS (PARTITION BY cd_estacao, month(month_start))
