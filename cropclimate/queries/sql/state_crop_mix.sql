-- uses: exact_yields, states
WITH shares AS (
    SELECT *, harvested_area_ha / sum(harvested_area_ha) OVER (PARTITION BY state_code, year) AS share
    FROM exact_yields SEMI JOIN states USING (state_code)
), shifts AS (
    SELECT state_code, year,
        if(count(past) > 0, sum(abs(coalesce(share, 0) - coalesce(past, 0))) / 2, NULL) AS mix_shift
    FROM shares
    FULL JOIN (SELECT state_code, crop_name, year + 1 AS year, share AS past FROM shares)
        USING (state_code, crop_name, year)
    GROUP BY ALL
)
SELECT state_code, year, count(*) AS crops, sum(harvested_area_ha) AS area_ha,
    first(crop_name ORDER BY harvested_area_ha DESC, crop_name) AS leading_crop,
    max(share) AS leading_share, 1 / sum(share * share) AS effective_crops, mix_shift
FROM shares JOIN shifts USING (state_code, year)
GROUP BY ALL
