-- Readings from April on scored against per-source statistics of March readings.
WITH r AS (
    SELECT point_id, source_id, recorded_at AS recorded_at, x AS x, y AS y
    FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY arrived_at) AS k FROM points)
    WHERE k = 1 AND isfinite(x) AND isfinite(y)
), t AS (
    SELECT * FROM r WHERE recorded_at < TIMESTAMP '2026-04-01 00:00:00'
), c AS (
    SELECT source_id, avg(x) AS cx, avg(y) AS cy FROM t GROUP BY source_id
), st AS (
    SELECT c.source_id, c.cx, c.cy, avg((t.x - c.cx) * (t.x - c.cx) + (t.y - c.cy) * (t.y - c.cy)) AS m,
        stddev_pop((t.x - c.cx) * (t.x - c.cx) + (t.y - c.cy) * (t.y - c.cy)) AS sd
    FROM t JOIN c ON t.source_id IS NOT DISTINCT FROM c.source_id GROUP BY c.source_id, c.cx, c.cy
), s AS (
    SELECT r.point_id, r.source_id, (r.x - st.cx) * (r.x - st.cx) + (r.y - st.cy) * (r.y - st.cy) AS d2, st.m, st.sd
    FROM r LEFT JOIN st ON r.source_id = st.source_id
    WHERE r.recorded_at >= TIMESTAMP '2026-04-01 00:00:00'
)
SELECT point_id, source_id, d2,
    CASE WHEN d2 IS NULL THEN NULL WHEN d2 > m + 5 * sd AND sd > 1e-9 * m THEN 1 ELSE 0 END AS outlier
FROM s
