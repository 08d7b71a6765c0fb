-- Every response of the three JSON feeds with its verdict and array elements.
SELECT * EXCLUDE (body, parsed), CASE
    WHEN coalesce(http_status, 0) NOT BETWEEN 200 AND 299 THEN 'http_error'
    WHEN tabela NOT IN ('1612', '1613') THEN 'unknown_table'
    WHEN json_type(parsed) = 'ARRAY'
        AND len(list_filter(json_type(parsed, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0 THEN 'ok'
    ELSE 'bad_json' END AS verdict,
    json_extract(parsed, '$[*]') AS elements
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed
    FROM (
        SELECT 'station' AS feed, * FROM station_responses
        UNION ALL BY NAME SELECT 'reading' AS feed, * FROM reading_responses
        UNION ALL BY NAME SELECT 'survey' AS feed, * FROM survey_responses
    )
)
