-- Squared distance between every pair of non-null source centroids on scaled values.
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
), c AS (
    SELECT source_id, avg(xs) AS cx, avg(ys) AS cy FROM s WHERE source_id IS NOT NULL GROUP BY source_id
)
SELECT l.source_id AS a, r2.source_id AS b, (l.cx - r2.cx) * (l.cx - r2.cx) + (l.cy - r2.cy) * (l.cy - r2.cy) AS d2
FROM c AS l JOIN c AS r2 ON l.source_id < r2.source_id
