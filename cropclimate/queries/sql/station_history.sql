-- uses: station_observations
WITH flagged AS (
    SELECT *, tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY cd_estacao ORDER BY fetched_at) AS is_change
    FROM (
        SELECT *, struct_pack(sg_estado, tp_estacao, cd_situacao, vl_latitude, vl_longitude) AS tracked
        FROM station_observations
    )
), runs AS (
    SELECT cd_estacao, version_no, sg_estado, tp_estacao, cd_situacao, vl_latitude, vl_longitude,
        min(fetched_at) AS valid_from, count(*) AS observations
    FROM (
        SELECT *, (sum(is_change::INTEGER) OVER (PARTITION BY cd_estacao ORDER BY fetched_at))
            ::INTEGER AS version_no
        FROM flagged
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (observations),
    lead(valid_from) OVER (PARTITION BY cd_estacao ORDER BY version_no) AS valid_to, observations
FROM runs
