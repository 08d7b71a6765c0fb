-- uses: season_cells, states
WITH sums AS (
    SELECT workbook_id, sheet_no, column_no, coalesce(upper(region), 'TOTAL') AS label,
        sum(value) AS summed
    FROM season_cells JOIN states ON label = state_code
    GROUP BY workbook_id, sheet_no, column_no, ROLLUP (region)
)
SELECT workbook_id, sheet_no, row_no, column_no, label, safra, value AS stated,
    coalesce(sums.summed, 0) AS summed
FROM season_cells LEFT JOIN sums USING (workbook_id, sheet_no, column_no, label)
WHERE sheet_no IN (1, 3)
    AND (label = 'TOTAL' OR label IN (SELECT upper(region) FROM states))
    AND round(abs(value - coalesce(sums.summed, 0)), 3) > 0.5
