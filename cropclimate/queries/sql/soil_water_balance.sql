-- uses: station_daily_rainfall
WITH RECURSIVE days AS MATERIALIZED (
    SELECT cd_estacao, rain_date, round(rain_mm * 1000)::BIGINT - 4000 AS change,
        row_number() OVER (PARTITION BY cd_estacao ORDER BY rain_date) AS day_no
    FROM station_daily_rainfall
), soil (cd_estacao, rain_date, day_no, unlimited) AS (
    SELECT cd_estacao, rain_date, day_no, 100000 + change FROM days WHERE day_no = 1
    UNION ALL
    SELECT days.cd_estacao, days.rain_date, days.day_no,
        least(greatest(unlimited, 0), 100000) + change
    FROM soil JOIN days ON days.cd_estacao = soil.cd_estacao AND days.day_no = soil.day_no + 1
)
SELECT cd_estacao, date_trunc('month', rain_date)::DATE AS month_start, count(*) AS days_observed,
    sum(greatest(-unlimited, 0)) / 1000 AS deficit_mm,
    sum(greatest(unlimited - 100000, 0)) / 1000 AS surplus_mm,
    count(*) FILTER (unlimited < 0) AS stress_days,
    least(greatest(arg_max(unlimited, day_no), 0), 100000) / 1000 AS end_storage_mm
FROM soil
GROUP BY 1, 2
