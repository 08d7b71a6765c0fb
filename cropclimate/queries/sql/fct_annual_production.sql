-- uses: production_yoy, dim_state, dim_crop, dim_time
SELECT dim_time.*, dim_state.*, dim_crop.*, production_yoy.* EXCLUDE (year, state_code, crop_name)
FROM production_yoy NATURAL JOIN dim_time NATURAL JOIN dim_state NATURAL JOIN dim_crop
