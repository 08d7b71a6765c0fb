-- uses: keyed_harvest
SELECT safra,
    CASE WHEN regexp_full_match(trimmed, '\d{4}') THEN trimmed::BIGINT
        WHEN regexp_full_match(trimmed, '\d{4}/\d{2}') THEN list_filter(
            range(trimmed[1:4]::BIGINT, trimmed[1:4]::BIGINT + 100),
            lambda later: later % 100 = trimmed[6:7]::BIGINT)[1]
    END AS harvest_year,
    staged_year, coalesce(harvest_year = staged_year, false) AS agrees, row_count
FROM (
    SELECT safra, year AS staged_year, count(*) AS row_count,
        regexp_replace(safra, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS trimmed
    FROM keyed_harvest
    GROUP BY ALL
)
