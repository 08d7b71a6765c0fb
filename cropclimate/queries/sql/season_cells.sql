-- Every cell below a season header in the three measure sheets of the usable workbooks.
-- uses: judged_workbooks, number_format
WITH grids AS (
    SELECT workbook_id, produto, fetched_at, sheet_no::INTEGER AS sheet_no,
        sheets[sheet_no].grid AS grid
    FROM judged_workbooks, range(1, 4) AS numbers (sheet_no)
    WHERE verdict = 'ok'
), grid_rows AS (
    SELECT * EXCLUDE (grid), grid[6] AS headers, unnest(grid) AS cells,
        generate_subscripts(grid, 1)::INTEGER AS row_no
    FROM grids
), grid_cells AS (
    SELECT * EXCLUDE (headers), unnest(headers) AS header,
        generate_subscripts(headers, 1)::INTEGER AS column_no
    FROM grid_rows
    WHERE row_no > 6
)
SELECT workbook_id, produto, fetched_at, sheet_no, row_no, column_no,
    upper(regexp_replace(cells[1], '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS label,
    regexp_extract(header, '\d{4}/\d{2,4}') AS safra,
    cells[column_no] AS cell_text,
    try_cast(regexp_extract(cell_text, number, 1) AS DOUBLE) AS value
FROM grid_cells, number_format
WHERE column_no > 1 AND safra <> ''
