-- The three sheets of each usable workbook, fully joined on season and state.
-- uses: sheet_cells, judged_workbooks
WITH books AS (
    SELECT workbook_id, produto, fetched_at,
        1 = row_number() OVER (PARTITION BY produto ORDER BY fetched_at DESC, workbook_id DESC)
            AS is_newest
    FROM judged_workbooks
    WHERE verdict = 'ok'
)
SELECT books.produto, safra, uf, area.value AS area_plantada_mil_ha,
    productivity.value AS produtividade_kg_ha, production.value AS producao_mil_ton,
    fetched_at AS loaded_at, workbook_id, is_newest
FROM (SELECT * FROM sheet_cells WHERE sheet_no = 1) AS area
FULL JOIN (SELECT * FROM sheet_cells WHERE sheet_no = 2) AS productivity
    USING (workbook_id, safra, uf)
FULL JOIN (SELECT * FROM sheet_cells WHERE sheet_no = 3) AS production
    USING (workbook_id, safra, uf)
JOIN books USING (workbook_id)
