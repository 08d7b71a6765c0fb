-- uses: station_counts, state_rainfall
SELECT * FROM station_counts LEFT JOIN state_rainfall USING (state_code, year)
