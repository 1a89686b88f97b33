-- Readings whose flag differs between a run over readings first arriving before May and a run over all.
WITH r_a AS (
    SELECT point_id, source_id, x AS x, y AS y
    FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY arrived_at) AS k FROM points)
    WHERE k = 1 AND isfinite(x) AND isfinite(y) AND arrived_at < TIMESTAMP '2026-05-01 00:00:00'
), b_a AS (
    SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM r_a
), s_a AS (
    SELECT r_a.*,
        CASE WHEN xhi = xlo THEN 0.0 ELSE (x - xlo) / (xhi - xlo) END AS xs,
        CASE WHEN yhi = ylo THEN 0.0 ELSE (y - ylo) / (yhi - ylo) END AS ys
    FROM r_a, b_a
), c_a AS (
    SELECT source_id, avg(xs) AS cx, avg(ys) AS cy FROM s_a GROUP BY source_id
), d_a AS (
    SELECT s_a.*, (s_a.xs - c_a.cx) * (s_a.xs - c_a.cx) + (s_a.ys - c_a.cy) * (s_a.ys - c_a.cy) AS d2
    FROM s_a JOIN c_a ON s_a.source_id IS NOT DISTINCT FROM c_a.source_id
), st_a AS (
    SELECT source_id, count(*) AS n, avg(d2) AS m, stddev_pop(d2) AS sd FROM d_a GROUP BY source_id
), f_a AS (
    SELECT d_a.*, st_a.m + 5 * st_a.sd AS threshold, st_a.m, st_a.sd,
        CASE WHEN d_a.d2 > st_a.m + 5 * st_a.sd AND st_a.sd > 1e-9 * st_a.m THEN 1 ELSE 0 END AS outlier
    FROM d_a JOIN st_a ON d_a.source_id IS NOT DISTINCT FROM st_a.source_id
),
r_b AS (
    SELECT point_id, source_id, x AS x, y AS y
    FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY arrived_at) AS k FROM points)
    WHERE k = 1 AND isfinite(x) AND isfinite(y)
), b_b AS (
    SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM r_b
), s_b AS (
    SELECT r_b.*,
        CASE WHEN xhi = xlo THEN 0.0 ELSE (x - xlo) / (xhi - xlo) END AS xs,
        CASE WHEN yhi = ylo THEN 0.0 ELSE (y - ylo) / (yhi - ylo) END AS ys
    FROM r_b, b_b
), c_b AS (
    SELECT source_id, avg(xs) AS cx, avg(ys) AS cy FROM s_b GROUP BY source_id
), d_b AS (
    SELECT s_b.*, (s_b.xs - c_b.cx) * (s_b.xs - c_b.cx) + (s_b.ys - c_b.cy) * (s_b.ys - c_b.cy) AS d2
    FROM s_b JOIN c_b ON s_b.source_id IS NOT DISTINCT FROM c_b.source_id
), st_b AS (
    SELECT source_id, count(*) AS n, avg(d2) AS m, stddev_pop(d2) AS sd FROM d_b GROUP BY source_id
), f_b AS (
    SELECT d_b.*, st_b.m + 5 * st_b.sd AS threshold, st_b.m, st_b.sd,
        CASE WHEN d_b.d2 > st_b.m + 5 * st_b.sd AND st_b.sd > 1e-9 * st_b.m THEN 1 ELSE 0 END AS outlier
    FROM d_b JOIN st_b ON d_b.source_id IS NOT DISTINCT FROM st_b.source_id
)
SELECT fb.point_id, fb.source_id, fa.outlier AS outlier_a, fb.outlier AS outlier_b
FROM f_b AS fb JOIN f_a AS fa ON fa.point_id = fb.point_id WHERE fa.outlier <> fb.outlier
