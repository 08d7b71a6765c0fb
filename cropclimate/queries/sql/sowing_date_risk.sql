-- The list [storage, deficit] is carried through the twelve dekads of each trial.
-- uses: located_days
WITH dekads AS (
    SELECT state_code, cd_estacao,
        36 * year(rain_date) + 3 * (month(rain_date) - 1) + (day(rain_date) > 10)::INTEGER
            + (day(rain_date) > 20)::INTEGER AS dekad,
        sum(round(rain_mm * 1000)::BIGINT)
            * max(if(day(rain_date) > 20, day(last_day(rain_date)) - 20, 10))
            // count(*) / 1000 - 40 AS change
    FROM located_days
    GROUP BY ALL
    HAVING count(*) >= 8
), trials AS (
    SELECT state_code, dekad, list([change]) OVER crop_cycle AS changes
    FROM dekads
    WINDOW crop_cycle AS (
        PARTITION BY cd_estacao ORDER BY dekad RANGE BETWEEN CURRENT ROW AND 11 FOLLOWING)
    QUALIFY len(changes) = 12
)
SELECT state_code, (dekad % 36 + 1)::INTEGER AS sowing_dekad, count(*) AS trials,
    avg(1 - deficit / 480) AS mean_supplied, avg((round(deficit, 3) > 168)::INTEGER) AS failure_risk
FROM (
    SELECT *, list_reduce([[25, 0]] || changes, lambda soil, step: [
        least(greatest(soil[1] + step[1], 0), 50), soil[2] - least(soil[1] + step[1], 0)
    ])[2] AS deficit
    FROM trials
)
GROUP BY ALL
