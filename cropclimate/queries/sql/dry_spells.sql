-- uses: station_daily_rainfall
WITH spells AS (
    SELECT cd_estacao, min(rain_date) AS start_date, max(rain_date) AS end_date,
        count(*) AS spell_days,
        count(*) FILTER (month(rain_date) IN (10, 11, 12, 1, 2, 3)) AS growing_season_days
    FROM (
        SELECT *, rain_date - (row_number() OVER (PARTITION BY cd_estacao ORDER BY rain_date))
            ::INTEGER AS spell
        FROM station_daily_rainfall
        WHERE rain_mm < 1
    )
    GROUP BY cd_estacao, spell
    HAVING count(*) >= 10
)
SELECT *, EXISTS (
    FROM station_daily_rainfall AS d WHERE d.cd_estacao = spells.cd_estacao AND rain_date = end_date + 1
) AS ended_by_rain
FROM spells
