-- Flags within each (source, day taken) window on original units.
WITH r AS (
    SELECT point_id, source_id, CAST(recorded_at AS DATE) AS day, x AS x, y AS y
    FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY arrived_at) AS k FROM points)
    WHERE k = 1 AND isfinite(x) AND isfinite(y)
), c AS (
    SELECT source_id, day, avg(x) AS cx, avg(y) AS cy FROM r GROUP BY source_id, day
), d AS (
    SELECT r.point_id, r.source_id, r.day, (r.x - c.cx) * (r.x - c.cx) + (r.y - c.cy) * (r.y - c.cy) AS d2
    FROM r JOIN c ON r.source_id IS NOT DISTINCT FROM c.source_id AND r.day = c.day
), st AS (
    SELECT source_id, day, avg(d2) AS m, stddev_pop(d2) AS sd FROM d GROUP BY source_id, day
)
SELECT d.point_id, d.source_id, d.day, d.d2, CASE WHEN d.d2 > st.m + 5 * st.sd AND st.sd > 1e-9 * st.m THEN 1 ELSE 0 END AS outlier
FROM d JOIN st ON d.source_id IS NOT DISTINCT FROM st.source_id AND d.day = st.day
