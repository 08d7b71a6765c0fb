-- uses: stated_listings, dated_readings
SELECT state_code, year, avg(precip_mm) AS avg_precip_mm
FROM dated_readings JOIN stated_listings USING (cd_estacao)
WHERE isfinite(precip_mm) AND year IS NOT NULL
GROUP BY ALL
