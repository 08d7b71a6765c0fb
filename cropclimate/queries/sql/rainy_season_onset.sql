-- Each year's calendar runs from 1 September for 160 days; 'd' marks a dry day, 'w' a wet one.
-- uses: station_daily_rainfall
WITH years AS (
    SELECT cd_estacao, year(rain_date) AS year, count(*) AS days_observed
    FROM station_daily_rainfall
    WHERE month(rain_date) >= 9
    GROUP BY ALL
    HAVING count(*) >= 100
), calendar AS (
    SELECT cd_estacao, year, days_observed, rain_date, coalesce(rain_mm, 0) AS mm
    FROM (
        SELECT *, make_date(year, 9, 1) + later::INTEGER AS rain_date
        FROM years, range(160) AS offsets (later)
    ) LEFT JOIN station_daily_rainfall USING (cd_estacao, rain_date)
), judged AS (
    SELECT *, year(rain_date) = year AND mm >= 1
            AND round(sum(mm) OVER (season ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING), 3) >= 20
            AS is_trigger,
        string_agg(if(mm < 1, 'd', 'w'), '') OVER (season ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING)
            NOT LIKE '%dddddddddd%' AS holds
    FROM calendar
    WINDOW season AS (PARTITION BY cd_estacao, year ORDER BY rain_date)
)
SELECT cd_estacao, year, days_observed, onset_date,
    count(*) FILTER (is_trigger AND (onset_date IS NULL OR rain_date < onset_date)) AS false_starts
FROM (
    SELECT *, min(rain_date) FILTER (is_trigger AND holds) OVER (PARTITION BY cd_estacao, year)
        AS onset_date
    FROM judged
)
GROUP BY ALL
