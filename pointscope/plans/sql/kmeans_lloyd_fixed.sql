-- Reproducible k-means: MD5-seeded centres, five Lloyd updates, final assignment.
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
), seeds AS (
    SELECT xs, ys, min(point_id) AS id FROM s GROUP BY xs, ys
), c0 AS (
    SELECT CAST(row_number() OVER (ORDER BY md5(CAST(id AS VARCHAR)), id) - 1 AS INTEGER) AS c, xs AS cx, ys AS cy
    FROM seeds ORDER BY md5(CAST(id AS VARCHAR)), id LIMIT 150
), a1 AS MATERIALIZED (
    SELECT s.point_id, s.xs, s.ys,
        min(struct_pack(d2 := (s.xs - c0.cx) * (s.xs - c0.cx) + (s.ys - c0.cy) * (s.ys - c0.cy), c := c0.c)).c AS c
    FROM s, c0 GROUP BY s.point_id, s.xs, s.ys
), c1 AS MATERIALIZED (
    SELECT c0.c, coalesce(m.cx, c0.cx) AS cx, coalesce(m.cy, c0.cy) AS cy
    FROM c0 LEFT JOIN (SELECT c, avg(xs) AS cx, avg(ys) AS cy FROM a1 GROUP BY c) AS m ON m.c = c0.c
), a2 AS MATERIALIZED (
    SELECT s.point_id, s.xs, s.ys,
        min(struct_pack(d2 := (s.xs - c1.cx) * (s.xs - c1.cx) + (s.ys - c1.cy) * (s.ys - c1.cy), c := c1.c)).c AS c
    FROM s, c1 GROUP BY s.point_id, s.xs, s.ys
), c2 AS MATERIALIZED (
    SELECT c1.c, coalesce(m.cx, c1.cx) AS cx, coalesce(m.cy, c1.cy) AS cy
    FROM c1 LEFT JOIN (SELECT c, avg(xs) AS cx, avg(ys) AS cy FROM a2 GROUP BY c) AS m ON m.c = c1.c
), a3 AS MATERIALIZED (
    SELECT s.point_id, s.xs, s.ys,
        min(struct_pack(d2 := (s.xs - c2.cx) * (s.xs - c2.cx) + (s.ys - c2.cy) * (s.ys - c2.cy), c := c2.c)).c AS c
    FROM s, c2 GROUP BY s.point_id, s.xs, s.ys
), c3 AS MATERIALIZED (
    SELECT c2.c, coalesce(m.cx, c2.cx) AS cx, coalesce(m.cy, c2.cy) AS cy
    FROM c2 LEFT JOIN (SELECT c, avg(xs) AS cx, avg(ys) AS cy FROM a3 GROUP BY c) AS m ON m.c = c2.c
), a4 AS MATERIALIZED (
    SELECT s.point_id, s.xs, s.ys,
        min(struct_pack(d2 := (s.xs - c3.cx) * (s.xs - c3.cx) + (s.ys - c3.cy) * (s.ys - c3.cy), c := c3.c)).c AS c
    FROM s, c3 GROUP BY s.point_id, s.xs, s.ys
), c4 AS MATERIALIZED (
    SELECT c3.c, coalesce(m.cx, c3.cx) AS cx, coalesce(m.cy, c3.cy) AS cy
    FROM c3 LEFT JOIN (SELECT c, avg(xs) AS cx, avg(ys) AS cy FROM a4 GROUP BY c) AS m ON m.c = c3.c
), a5 AS MATERIALIZED (
    SELECT s.point_id, s.xs, s.ys,
        min(struct_pack(d2 := (s.xs - c4.cx) * (s.xs - c4.cx) + (s.ys - c4.cy) * (s.ys - c4.cy), c := c4.c)).c AS c
    FROM s, c4 GROUP BY s.point_id, s.xs, s.ys
), c5 AS MATERIALIZED (
    SELECT c4.c, coalesce(m.cx, c4.cx) AS cx, coalesce(m.cy, c4.cy) AS cy
    FROM c4 LEFT JOIN (SELECT c, avg(xs) AS cx, avg(ys) AS cy FROM a5 GROUP BY c) AS m ON m.c = c4.c
), a6 AS MATERIALIZED (
    SELECT s.point_id, s.xs, s.ys,
        min(struct_pack(d2 := (s.xs - c5.cx) * (s.xs - c5.cx) + (s.ys - c5.cy) * (s.ys - c5.cy), c := c5.c)).c AS c
    FROM s, c5 GROUP BY s.point_id, s.xs, s.ys
)
SELECT point_id, c AS cluster FROM a6
