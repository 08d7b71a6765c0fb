-- uses: stg_production
SELECT DISTINCT year, year - year % 10 AS decade FROM stg_production
