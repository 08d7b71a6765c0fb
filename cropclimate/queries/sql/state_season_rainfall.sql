-- uses: located_days
SELECT *, season_rain_mm / if(count(*) OVER state > 1, nullif(avg(season_rain_mm) OVER state, 0), NULL)
    AS rain_ratio
FROM (
    SELECT state_code, year(rain_date) + (month(rain_date) >= 10)::INTEGER AS year,
        count(DISTINCT rain_date) AS days_covered, count(DISTINCT cd_estacao) AS stations,
        182 * sum(rain_mm * weight) / days_covered AS season_rain_mm
    FROM located_days
    WHERE month(rain_date) IN (10, 11, 12, 1, 2, 3)
    GROUP BY 1, 2
    HAVING days_covered >= 150
)
WINDOW state AS (PARTITION BY state_code)
