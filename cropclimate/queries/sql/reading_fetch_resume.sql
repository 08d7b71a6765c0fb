-- uses: station_requests, judged_responses
SELECT cd_estacao, request_path, count(response_id) AS attempts, max(fetched_at) AS last_fetched_at,
    first(http_status ORDER BY fetched_at DESC, response_id DESC) AS last_status,
    CASE WHEN bool_or(verdict = 'ok') THEN 'done' WHEN attempts > 0 THEN 'retry' ELSE 'new' END
        AS progress
FROM station_requests LEFT JOIN judged_responses USING (cd_estacao, data_inicio, data_fim)
GROUP BY cd_estacao, request_path
