-- One catalog record per station and download time.
-- uses: station_records
SELECT *
FROM station_records
WHERE cd_estacao IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY cd_estacao, fetched_at ORDER BY response_id DESC, element_no DESC)
