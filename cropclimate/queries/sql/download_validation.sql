-- uses: judged_workbooks, judged_responses
SELECT 'workbook' AS feed, workbook_id AS download_id, verdict,
    CASE WHEN verdict = 'ok' THEN len(sheets) END AS item_count
FROM judged_workbooks
UNION ALL
SELECT feed, response_id, verdict, CASE WHEN verdict = 'ok' THEN len(elements) END
FROM judged_responses
