-- uses: workbook_rows
SELECT * EXCLUDE (loaded_at, workbook_id, is_newest) FROM workbook_rows WHERE is_newest
