-- uses: response_elements, number_format
SELECT response_id, element_no, fetched_at, element ->> 'CD_ESTACAO' AS cd_estacao,
    element ->> 'DT_MEDICAO' AS measurement_date,
    try_cast(regexp_extract(replace(element ->> 'CHUVA', ',', '.'), number, 1) AS DOUBLE)
        AS precip_mm
FROM response_elements, number_format
WHERE feed = 'reading'
