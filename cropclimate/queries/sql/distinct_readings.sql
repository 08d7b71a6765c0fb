-- The valid readings, copies counted once.
-- uses: dated_readings
SELECT DISTINCT * FROM dated_readings WHERE is_valid
