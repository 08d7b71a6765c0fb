-- uses: production_yoy, states
SELECT crop_name, year, (row_number() OVER ranking)::INTEGER AS state_rank, state_code,
    production_ton, share, sum(share) OVER ranking AS cumulative_share,
    count(*) OVER market AS producing_states, sum(share * share) OVER market AS concentration
FROM (
    SELECT *, production_ton / sum(production_ton) OVER (PARTITION BY crop_name, year) AS share
    FROM production_yoy SEMI JOIN states USING (state_code)
)
WINDOW market AS (PARTITION BY crop_name, year),
    ranking AS (market ORDER BY production_ton DESC, state_code)
QUALIFY state_rank <= 5
