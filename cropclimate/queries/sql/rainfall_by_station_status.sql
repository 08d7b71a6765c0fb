-- uses: station_daily_rainfall, station_history
SELECT d.cd_estacao, coalesce(h.version_no, 0) AS version_no, sg_estado, cd_situacao,
    count(*) AS days_observed, min(rain_date) AS first_date, max(rain_date) AS last_date,
    sum(rain_mm) AS rain_mm
FROM station_daily_rainfall AS d LEFT JOIN station_history AS h
    ON h.cd_estacao = d.cd_estacao AND epoch_us(valid_from) <= epoch_us(rain_date)
    AND coalesce(epoch_us(valid_to), 9223372036854775807) > epoch_us(rain_date)
GROUP BY ALL
