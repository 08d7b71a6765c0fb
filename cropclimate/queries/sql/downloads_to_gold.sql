-- The warehouse as built on the loads' results in place of the stored raw tables.
-- uses: ingest_crop_workbooks as raw_crop_harvest, ingest_weather_stations as raw_weather_station
-- uses: ingest_weather_readings as raw_weather_measurement, harvests_with_climate
SELECT * FROM harvests_with_climate
