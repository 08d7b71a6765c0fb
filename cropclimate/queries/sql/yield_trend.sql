-- uses: exact_yields
WITH points AS (
    SELECT state_code, crop_name, year, yield_ton_per_ha AS y FROM exact_yields WHERE year <= 2100
), pair_slopes AS (
    SELECT state_code, crop_name, median((b.y - a.y) / (b.year - a.year)) AS robust_slope
    FROM points AS a JOIN points AS b USING (state_code, crop_name)
    WHERE a.year < b.year
    GROUP BY ALL
)
SELECT state_code, crop_name, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
    regr_slope(y, year) AS slope, regr_intercept(y, year) + slope * last_year AS trend_yield,
    robust_slope
FROM points JOIN pair_slopes USING (state_code, crop_name)
GROUP BY state_code, crop_name, robust_slope
HAVING count(*) >= 10
