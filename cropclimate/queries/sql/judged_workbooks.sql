-- Every workbook download with its verdict.
SELECT *, CASE
    WHEN coalesce(http_status, 0) NOT BETWEEN 200 AND 299 THEN 'http_error'
    WHEN contains(content_type, 'html') OR starts_with(hex(leading_bytes), hex('<!DOC')) THEN 'html'
    WHEN len(sheets[1].grid) >= 6 AND len(sheets[2].grid) >= 6 AND len(sheets[3].grid) >= 6
        THEN 'ok'
    ELSE 'bad_layout' END AS verdict
FROM crop_workbooks
