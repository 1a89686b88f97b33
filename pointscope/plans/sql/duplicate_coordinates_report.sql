-- Coordinate pairs held by two or more readings.
WITH r AS (
    SELECT point_id, source_id, x + 0.0 AS x, y + 0.0 AS y
    FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY arrived_at) AS k FROM points)
    WHERE k = 1 AND isfinite(x) AND isfinite(y)
)
SELECT x, y, count(*) AS readings, count(DISTINCT source_id) AS sources FROM r GROUP BY x, y HAVING count(*) >= 2
