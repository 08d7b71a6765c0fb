-- uses: season_cells, states
SELECT workbook_id, sheet_no, row_no, column_no, produto,
    ['area_plantada_mil_ha', 'produtividade_kg_ha', 'producao_mil_ton'][sheet_no] AS measure,
    safra, label AS uf, cell_text, value
FROM season_cells
WHERE label IN (SELECT state_code FROM states)
