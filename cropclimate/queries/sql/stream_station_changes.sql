-- uses: station_observations
SELECT cd_estacao, fetched_at AS changed_at,
    if(row_number() OVER in_time = 1, 'listed', 'changed') AS event_kind,
    lag(cd_situacao) OVER in_time AS old_status, cd_situacao AS new_status
FROM station_observations
WINDOW in_time AS (PARTITION BY cd_estacao ORDER BY fetched_at)
QUALIFY event_kind = 'listed' OR old_status IS DISTINCT FROM new_status
