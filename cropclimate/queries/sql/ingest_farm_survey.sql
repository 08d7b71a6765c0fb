-- uses: response_elements, number_format
SELECT tabela, element ->> 'D1C' AS uf_cod, element ->> 'D1N' AS uf_nome,
    element ->> 'D2C' AS variavel_cod, element ->> 'D2N' AS variavel_nome, element ->> 'D3C' AS ano,
    element ->> 'D4C' AS produto_cod, element ->> 'D4N' AS produto_nome,
    try_cast(regexp_extract(replace(element ->> 'V', ',', '.'), number, 1) AS DOUBLE) AS valor,
    element ->> 'MN' AS unidade
FROM response_elements, number_format
WHERE feed = 'survey' AND is_newest AND element_no > 1
