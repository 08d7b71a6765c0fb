-- uses: stg_climate_by_state, dim_state, dim_time
SELECT dim_time.*, dim_state.*, stg_climate_by_state.* EXCLUDE (year, state_code)
FROM stg_climate_by_state NATURAL JOIN dim_time NATURAL JOIN dim_state
