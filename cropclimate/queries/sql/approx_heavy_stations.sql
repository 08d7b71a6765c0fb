-- uses: dated_readings
SELECT year, cd_estacao, (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS year_readings,
    count(*) AS estimated_readings
FROM dated_readings
WHERE cd_estacao IS NOT NULL AND year IS NOT NULL AND isfinite(precip_mm)
GROUP BY year, cd_estacao
QUALIFY 50 * estimated_readings >= year_readings
