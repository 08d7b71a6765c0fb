-- uses: stg_production, states
SELECT DISTINCT state_code, coalesce(state_name, 'Desconhecido') AS state_name,
    coalesce(region, 'Desconecido') AS region
FROM stg_production LEFT JOIN states USING (state_code)
