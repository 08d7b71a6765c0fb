-- uses: sheet_cells, response_elements, number_format
SELECT 'workbook' AS feed, measure, cell_text AS sent_text, count(*) AS occurrences
FROM sheet_cells
WHERE value IS NULL AND cell_text IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT feed, measure, element ->> json_key AS sent_text, count(*)
FROM response_elements JOIN (VALUES
    ('station', 'vl_latitude', 'VL_LATITUDE'), ('station', 'vl_longitude', 'VL_LONGITUDE'),
    ('station', 'vl_altitude', 'VL_ALTITUDE'), ('reading', 'precip_mm', 'CHUVA'),
    ('survey', 'valor', 'V')
) AS measures (feed, measure, json_key) USING (feed), number_format
WHERE (feed <> 'survey' OR element_no > 1)
    AND NOT regexp_matches(replace(sent_text, ',', '.'), number)
GROUP BY ALL
