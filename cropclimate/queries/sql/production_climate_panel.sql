-- uses: harvests_with_climate, state_season_rainfall
SELECT h.year, h.state_code, crop_name, region, production_ton, yield_ton_per_ha, yoy_change,
    station_count, avg_precip_mm, now.season_rain_mm, now.rain_ratio,
    past.season_rain_mm AS previous_season_rain_mm
FROM harvests_with_climate AS h
LEFT JOIN state_season_rainfall AS now ON now.state_code = h.state_code AND now.year = h.year
LEFT JOIN state_season_rainfall AS past ON past.state_code = h.state_code AND past.year = h.year - 1
