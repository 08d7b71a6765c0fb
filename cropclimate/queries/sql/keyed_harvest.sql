-- Every raw harvest row with the year, crop and state that staging gives it.
-- uses: finite_harvest, main_crops
SELECT finite_harvest.*,
    if(regexp_matches(safra, '(?s)^\d{4}.\d{2}'), try_cast(safra[1:4] AS BIGINT), NULL) AS start_year,
    start_year + (try_cast(safra[6:7] AS BIGINT) + 10000 - start_year) % 100 AS year,
    coalesce(main_name, regexp_replace(lower(produto), '\s*\([^)\n]*\)', '', 'g')) AS crop_name,
    upper(regexp_replace(uf, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS state_code
FROM finite_harvest LEFT JOIN main_crops ON starts_with(lower(produto), prefix)
