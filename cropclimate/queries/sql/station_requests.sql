SELECT DISTINCT cd_estacao, '2020-01-01' AS data_inicio, '2024-12-31' AS data_fim,
    '/estacao/historico/2020-01-01/2024-12-31/' || cd_estacao AS request_path
FROM raw_weather_station
WHERE cd_estacao IS NOT NULL
