-- uses: rainfall_extreme_indices, station_directory
SELECT state_code, return_years, station_years, mean_mm - 0.5772156649 * scale_mm AS location_mm,
    scale_mm, location_mm - scale_mm * ln(-ln(1 - 1 / return_years)) AS level_mm
FROM (
    SELECT state_code, count(*) AS station_years, avg(max_1day_mm) AS mean_mm,
        stddev_samp(max_1day_mm) * sqrt(6) / pi() AS scale_mm
    FROM rainfall_extreme_indices JOIN station_directory USING (cd_estacao)
    WHERE days_observed >= 300 AND state_code IS NOT NULL
    GROUP BY state_code
), (VALUES (10), (25), (50), (100)) AS periods (return_years)
WHERE station_years >= 5
