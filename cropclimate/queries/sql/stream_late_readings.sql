-- uses: dated_readings
SELECT load_date, count(*) AS row_count, count(*) - count(delay) AS undated,
    count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay BETWEEN 0 AND 7) AS on_time,
    count(*) FILTER (delay > 7) AS late, max(delay) AS max_delay_days,
    count(DISTINCT date_trunc('month', rain_date)) FILTER (delay > 7) AS reopened_months
FROM (
    SELECT rain_date, make_timestamp(epoch_us(loaded_at))::DATE AS load_date,
        load_date - rain_date AS delay
    FROM dated_readings
)
GROUP BY load_date
