-- x and y scaled within each source.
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
    SELECT source_id, min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM r GROUP BY source_id
)
SELECT r.point_id, r.source_id,
    CASE WHEN g.xhi = g.xlo THEN 0.0 ELSE (r.x - g.xlo) / (g.xhi - g.xlo) END AS x_scaled,
    CASE WHEN g.yhi = g.ylo THEN 0.0 ELSE (r.y - g.ylo) / (g.yhi - g.ylo) END AS y_scaled
FROM r JOIN g ON r.source_id IS NOT DISTINCT FROM g.source_id
