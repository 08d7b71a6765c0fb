-- uses: survey_annual_production, production_yoy
SELECT year, state_code, crop_name, production_ton AS harvest_ton, survey_ton,
    survey_ton / harvest_ton AS survey_ratio,
    CASE WHEN survey_ton IS NULL THEN 'harvest_only' WHEN harvest_ton IS NULL THEN 'survey_only'
        WHEN 10 * abs(survey_ton - harvest_ton) <= harvest_ton THEN 'agree'
        ELSE 'differ' END AS status,
    coalesce(harvest_ton, survey_ton) AS best_ton
FROM production_yoy FULL JOIN (
    SELECT year, state_code, crop_name, sum(production_ton) AS survey_ton
    FROM survey_annual_production
    WHERE production_ton > 0 AND state_code || crop_name IS NOT NULL
    GROUP BY ALL
) USING (year, state_code, crop_name)
