-- Sources whose readings hold a single value in x or in y.
WITH r AS (
    SELECT point_id, source_id, x AS x, y AS y
    FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY arrived_at) AS k FROM points)
    WHERE k = 1 AND isfinite(x) AND isfinite(y)
), b AS (
    SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM r
), s AS (
    SELECT r.*,
        CASE WHEN xhi = xlo THEN 0.0 ELSE (x - xlo) / (xhi - xlo) END AS xs,
        CASE WHEN yhi = ylo THEN 0.0 ELSE (y - ylo) / (yhi - ylo) END AS ys
    FROM r, b
), g AS (
    SELECT source_id, count(*) AS readings, min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi
    FROM r GROUP BY source_id
)
SELECT source_id, 'x' AS coord, xlo + 0.0 AS value, readings FROM g WHERE xlo = xhi
UNION ALL
SELECT source_id, 'y' AS coord, ylo + 0.0 AS value, readings FROM g WHERE ylo = yhi
