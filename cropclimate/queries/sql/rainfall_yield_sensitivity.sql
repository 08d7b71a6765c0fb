-- uses: crop_failure_years, state_season_rainfall
SELECT crop_name, pairs, states, if(rain_varies, slope, NULL) AS slope,
    if(rain_varies, intercept, NULL) AS intercept,
    if(rain_varies AND yield_varies, correlation, NULL) AS correlation
FROM (
    SELECT crop_name, count(*) AS pairs, count(DISTINCT state_code) AS states,
        regr_slope(yield_ratio, rain_ratio) AS slope,
        regr_intercept(yield_ratio, rain_ratio) AS intercept,
        corr(yield_ratio, rain_ratio) AS correlation,
        max(rain_ratio) - min(rain_ratio) >= 1e-6 AS rain_varies,
        max(yield_ratio) - min(yield_ratio) >= 1e-6 AS yield_varies
    FROM crop_failure_years JOIN state_season_rainfall USING (year, state_code)
    WHERE rain_ratio IS NOT NULL
    GROUP BY crop_name
)
WHERE pairs >= 3
