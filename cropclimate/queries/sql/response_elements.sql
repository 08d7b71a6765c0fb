-- Every element of every usable response, and whether that is its request's newest.
-- uses: judged_responses
SELECT * EXCLUDE (elements), unnest(elements) AS element,
    generate_subscripts(elements, 1)::INTEGER AS element_no
FROM (
    SELECT *, 1 = row_number() OVER (
        PARTITION BY feed, station_type, page_token, cd_estacao, data_inicio, data_fim, tabela
        ORDER BY fetched_at DESC, response_id DESC) AS is_newest
    FROM judged_responses
    WHERE verdict = 'ok'
)
