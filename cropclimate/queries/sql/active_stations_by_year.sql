-- uses: station_directory
WITH used AS (
    SELECT *, year(start_date) AS first_year, year(end_date) AS last_year
    FROM station_directory
    WHERE state_code IS NOT NULL AND start_date IS NOT NULL
        AND (end_date IS NULL OR end_date >= start_date)
)
SELECT state_code, year, count(*) FILTER (coalesce(last_year, year) >= year) AS operating,
    count(*) FILTER (coalesce(last_year, year) >= year AND station_kind = 'automatic')
        AS automatic_operating,
    count(*) FILTER (first_year = year) AS opened, count(*) FILTER (last_year = year) AS closed
FROM used JOIN range(1900, 2100) AS years (year) ON year >= first_year
WHERE year <= (SELECT max(greatest(first_year, last_year)) FROM used)
GROUP BY state_code, year
