-- uses: station_daily_rainfall, station_directory
WITH RECURSIVE heavy AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY rain_date, grid_row, grid_column) AS node
    FROM (
        SELECT cd_estacao, rain_date, rain_mm, floor(2 * latitude) AS grid_row,
            (floor(2 * longitude) + 720) % 720 AS grid_column
        FROM station_daily_rainfall JOIN station_directory USING (cd_estacao)
        WHERE rain_mm >= 50 AND latitude IS NOT NULL
    )
), links AS MATERIALIZED (
    SELECT DISTINCT a.node, b.node AS next_node
    FROM heavy AS a JOIN heavy AS b ON b.rain_date BETWEEN a.rain_date - 1 AND a.rain_date + 1
    WHERE abs(a.grid_row - b.grid_row) <= 1 AND abs(a.grid_column - b.grid_column) IN (0, 1, 719)
), reachable (node, other) AS (
    SELECT * FROM links
    UNION
    SELECT reachable.node, next_node FROM reachable JOIN links ON links.node = other
)
SELECT first(cd_estacao ORDER BY rain_mm DESC, rain_date, cd_estacao) AS peak_station,
    first(rain_date ORDER BY rain_mm DESC, rain_date) AS peak_date, max(rain_mm) AS peak_mm,
    min(rain_date) AS start_date, max(rain_date) AS end_date, count(DISTINCT node) AS cell_days,
    count(*) AS station_days
FROM heavy JOIN (SELECT node, min(other) AS storm FROM reachable GROUP BY node) USING (node)
GROUP BY storm
