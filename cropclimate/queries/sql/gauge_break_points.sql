-- Pettitt's statistic by its definition: signs of all pairs that span the break.
-- uses: station_monthly_rainfall, station_directory
WITH departures AS (
    SELECT cd_estacao, month_start, round(month_mm - avg(month_mm) OVER others, 6) AS mm
    FROM station_monthly_rainfall JOIN station_directory USING (cd_estacao)
    WHERE month_mm IS NOT NULL AND state_code IS NOT NULL
    WINDOW others AS (
        PARTITION BY state_code, month_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
    QUALIFY mm IS NOT NULL
), splits AS (
    SELECT cd_estacao, cut.month_start AS break_month, abs(sum(sign(b.mm - a.mm))) AS strength,
        avg(b.mm - a.mm) AS shift_mm, count(*) OVER (PARTITION BY cd_estacao) + 1 AS months
    FROM departures AS cut JOIN departures AS a USING (cd_estacao)
    JOIN departures AS b USING (cd_estacao)
    WHERE a.month_start < cut.month_start AND b.month_start >= cut.month_start
    GROUP BY cd_estacao, cut.month_start
)
SELECT DISTINCT ON (cd_estacao) cd_estacao, months, break_month, shift_mm,
    least(2 * exp(-6 * strength ** 2 / (months ** 3 + months ** 2)), 1) AS p_value
FROM splits
WHERE months >= 24
ORDER BY strength DESC, break_month
