-- uses: located_days
SELECT state_code, year, count(DISTINCT cd_estacao) AS stations, sum(readings)::BIGINT AS readings,
    count(DISTINCT rain_date) AS days_covered, sum(rain_mm) / sum(readings) AS mean_reading_mm,
    if(days_covered >= 300, sum(rain_mm * weight) / days_covered, NULL)
        * dayofyear(make_date(year, 12, 31)) AS annual_rain_mm
FROM (SELECT *, year(rain_date) AS year FROM located_days)
GROUP BY state_code, year
