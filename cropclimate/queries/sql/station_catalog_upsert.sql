-- uses: newest_listings, ingest_weather_stations
WITH stored AS (
    SELECT * EXCLUDE (loaded_at, listings) FROM newest_listings
), incoming AS (
    SELECT DISTINCT ON (cd_estacao) *
    FROM ingest_weather_stations
    WHERE cd_estacao IS NOT NULL
    ORDER BY COLUMNS(*) DESC
)
SELECT *, CASE
    WHEN cd_estacao NOT IN (SELECT cd_estacao FROM stored) THEN 'inserted'
    WHEN cd_estacao IN (SELECT cd_estacao FROM (FROM stored INTERSECT FROM incoming))
        THEN 'unchanged'
    ELSE 'updated' END AS action
FROM incoming
UNION ALL
SELECT *, 'unlisted' FROM stored ANTI JOIN incoming USING (cd_estacao)
