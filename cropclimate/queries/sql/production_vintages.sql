-- Each quarter's state is rebuilt from all loads up to it.
-- uses: keyed_harvest
WITH loads AS (
    SELECT *, date_trunc('quarter', make_timestamp(epoch_us(loaded_at)))::DATE AS loaded_in
    FROM keyed_harvest
    WHERE year IS NOT NULL AND crop_name || state_code IS NOT NULL
), known AS (
    SELECT year, crop_name, quarter_start, producao_mil_ton
    FROM (SELECT DISTINCT year, crop_name, loaded_in AS quarter_start FROM loads)
    JOIN loads USING (year, crop_name)
    WHERE loaded_in <= quarter_start
    QUALIFY 1 = row_number() OVER (
        PARTITION BY quarter_start, produto, safra, state_code
        ORDER BY loaded_at DESC, producao_mil_ton DESC)
)
SELECT year, crop_name, quarter_start, count(*) FILTER (producao_mil_ton > 0) AS figures,
    sum(if(producao_mil_ton > 0, 1000 * producao_mil_ton, 0)) AS production_ton,
    production_ton - lag(production_ton, 1, 0) OVER (
        PARTITION BY year, crop_name ORDER BY quarter_start) AS change_ton
FROM known
GROUP BY year, crop_name, quarter_start
