-- uses: stated_listings
SELECT state_code, start_year AS year, count(cd_estacao) AS station_count,
    count(*) FILTER (tp_estacao = 'T') AS automatic_stations,
    count(*) FILTER (tp_estacao = 'M') AS manual_stations,
    count(*) FILTER (cd_situacao = 'Ativa') AS active_stations
FROM stated_listings
WHERE start_year IS NOT NULL
GROUP BY ALL
