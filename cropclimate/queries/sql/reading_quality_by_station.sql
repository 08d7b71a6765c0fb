-- uses: dated_readings, station_daily_rainfall
WITH row_counts AS (
    SELECT cd_estacao, count(*) AS row_count,
        count(*) - count(DISTINCT (measurement_date, precip_mm, loaded_at)) AS copies,
        count(*) - count(rain_date) AS bad_dates,
        count(*) FILTER (precip_mm IS NULL OR isnan(precip_mm)) AS missing_values,
        count(*) FILTER (NOT isnan(precip_mm) AND precip_mm NOT BETWEEN 0 AND 500) AS out_of_range
    FROM dated_readings
    GROUP BY ALL
), days AS (
    SELECT *, rain_date - lag(rain_date) OVER (PARTITION BY cd_estacao ORDER BY rain_date) AS step,
        rain_date - (row_number() OVER (PARTITION BY cd_estacao, rain_mm ORDER BY rain_date))
            ::INTEGER AS run
    FROM station_daily_rainfall
), records AS (
    SELECT cd_estacao, count(*) AS observed, min(rain_date) AS first_date,
        max(rain_date) AS last_date, max(step) - 1 AS gap,
        count(*) FILTER (rain_mm > 0 AND run_days >= 5) AS stuck
    FROM (SELECT *, count(*) OVER (PARTITION BY cd_estacao, rain_mm, run) AS run_days FROM days)
    GROUP BY ALL
)
SELECT row_counts.*, coalesce(observed, 0) AS days_observed, first_date, last_date,
    coalesce(gap, 0) AS longest_gap_days, coalesce(stuck, 0) AS stuck_days,
    coalesce(cd_estacao IN (SELECT cd_estacao FROM raw_weather_station), false) AS in_catalog
FROM row_counts LEFT JOIN records USING (cd_estacao)
