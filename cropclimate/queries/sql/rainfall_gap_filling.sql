-- uses: gauge_records, neighbor_days, station_daily_rainfall
SELECT cd_estacao, rain_date, count(neighbor_mm) AS donors_used,
    sum(neighbor_mm * weight) / sum(weight) AS estimated_mm
FROM (
    SELECT cd_estacao, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS rain_date
    FROM gauge_records
    EXCEPT
    SELECT cd_estacao, rain_date FROM station_daily_rainfall
) LEFT JOIN neighbor_days USING (cd_estacao, rain_date)
GROUP BY cd_estacao, rain_date
