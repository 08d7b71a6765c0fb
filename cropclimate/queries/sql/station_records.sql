-- Every station in every usable catalog response.
-- uses: response_elements, number_format
SELECT response_id, element_no, fetched_at, is_newest,
    element ->> 'CD_ESTACAO' AS cd_estacao, element ->> 'DC_NOME' AS dc_nome,
    element ->> 'SG_ESTADO' AS sg_estado, element ->> 'TP_ESTACAO' AS tp_estacao,
    numbers[1] AS vl_latitude, numbers[2] AS vl_longitude, numbers[3] AS vl_altitude,
    element ->> 'DT_INICIO_OPERACAO' AS dt_inicio_operacao,
    element ->> 'DT_FIM_OPERACAO' AS dt_fim_operacao,
    element ->> 'CD_SITUACAO' AS cd_situacao, element ->> 'FL_CAPITAL' AS fl_capital,
    element ->> 'CD_OSCAR' AS cd_oscar, element ->> 'CD_DISTRITO' AS cd_distrito,
    element ->> 'SG_ENTIDADE' AS sg_entidade, element ->> 'CD_WSI' AS cd_wsi
FROM (
    SELECT *, list_transform(
        element ->> ['VL_LATITUDE', 'VL_LONGITUDE', 'VL_ALTITUDE'],
        lambda sent: try_cast(regexp_extract(replace(sent, ',', '.'), number, 1) AS DOUBLE)
    ) AS numbers
    FROM response_elements, number_format
    WHERE feed = 'station'
)
