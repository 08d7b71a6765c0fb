-- The fact rows with an area, and their unrounded yield.
-- uses: production_yoy
SELECT * REPLACE (production_ton / harvested_area_ha AS yield_ton_per_ha)
FROM production_yoy
WHERE harvested_area_ha > 0
