-- uses: station_records
SELECT * EXCLUDE (response_id, element_no, fetched_at, is_newest)
FROM station_records
WHERE is_newest
