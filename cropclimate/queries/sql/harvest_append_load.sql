-- uses: workbook_rows
SELECT *, NULL::BIGINT AS workbook_id FROM raw_crop_harvest
UNION ALL
SELECT * EXCLUDE (is_newest) FROM workbook_rows
