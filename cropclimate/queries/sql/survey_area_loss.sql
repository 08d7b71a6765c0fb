-- uses: survey_annual_production
WITH losses AS (
    SELECT *, greatest(planted_area_ha - harvested_area_ha, 0) AS lost,
        sum(lost) OVER (PARTITION BY state_code, year, crop_name) AS crop_lost
    FROM survey_annual_production
    WHERE state_code || crop_name IS NOT NULL AND planted_area_ha > 0 AND harvested_area_ha >= 0
)
SELECT state_code, year, count(*) AS products, sum(planted_area_ha) AS planted_area_ha,
    sum(lost) AS lost_area_ha, sum(lost) / sum(planted_area_ha) AS lost_share,
    if(sum(lost) > 0, first(crop_name ORDER BY crop_lost DESC, crop_name), NULL) AS worst_crop,
    nullif(max(crop_lost), 0) AS worst_crop_lost_ha
FROM losses
GROUP BY state_code, year
