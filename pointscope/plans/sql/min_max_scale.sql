-- Readings scaled into [0, 1] with the global bounds on every row.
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
)
SELECT point_id, xs AS x_scaled, ys AS y_scaled, xlo AS x_min, xhi AS x_max, ylo AS y_min, yhi AS y_max
FROM s, b
