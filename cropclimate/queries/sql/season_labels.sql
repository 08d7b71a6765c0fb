-- uses: judged_workbooks
SELECT header, nullif(regexp_extract(header, '\d{4}/\d{2,4}'), '') AS safra,
    safra[1:4]::BIGINT + (safra[6:7]::BIGINT + 10000 - safra[1:4]::BIGINT) % 100 AS staged_year,
    count(*) AS column_count
FROM (
    SELECT unnest(sheets[sheet_no].grid[6][2:]) AS header
    FROM judged_workbooks, range(1, 4) AS numbers (sheet_no)
    WHERE verdict = 'ok'
)
GROUP BY header
