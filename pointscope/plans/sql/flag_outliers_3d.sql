-- The 5-deviation source rule over scaled x, y and z.
WITH r AS (
    SELECT point_id, source_id, x AS x, y AS y, z AS z
    FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY arrived_at) AS k FROM points)
    WHERE k = 1 AND isfinite(x) AND isfinite(y) AND isfinite(z)
), b AS (
    SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi, min(z) AS zlo, max(z) AS zhi FROM r
), s AS (
    SELECT r.*,
        CASE WHEN xhi = xlo THEN 0.0 ELSE (x - xlo) / (xhi - xlo) END AS xs,
        CASE WHEN yhi = ylo THEN 0.0 ELSE (y - ylo) / (yhi - ylo) END AS ys,
        CASE WHEN zhi = zlo THEN 0.0 ELSE (z - zlo) / (zhi - zlo) END AS zs
    FROM r, b
), c AS (
    SELECT source_id, avg(xs) AS cx, avg(ys) AS cy, avg(zs) AS cz FROM s GROUP BY source_id
), d AS (
    SELECT s.point_id, s.source_id,
        (s.xs - c.cx) * (s.xs - c.cx) + (s.ys - c.cy) * (s.ys - c.cy) + (s.zs - c.cz) * (s.zs - c.cz) AS d2
    FROM s JOIN c ON s.source_id IS NOT DISTINCT FROM c.source_id
), st AS (
    SELECT source_id, avg(d2) AS m, stddev_pop(d2) AS sd FROM d GROUP BY source_id
)
SELECT d.point_id, d.source_id, d.d2,
    CASE WHEN d.d2 > st.m + 5 * st.sd AND st.sd > 1e-9 * st.m THEN 1 ELSE 0 END AS outlier
FROM d JOIN st ON d.source_id IS NOT DISTINCT FROM st.source_id
