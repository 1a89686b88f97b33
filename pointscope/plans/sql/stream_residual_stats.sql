-- Per source: centroid and spread of squared distances to it, in original units.
WITH r AS (
    SELECT point_id, source_id, x AS x, y AS y
    FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY arrived_at) AS k FROM points)
    WHERE k = 1 AND isfinite(x) AND isfinite(y)
), c AS (
    SELECT source_id, avg(x) AS cx, avg(y) AS cy FROM r GROUP BY source_id
), d AS (
    SELECT r.source_id, (r.x - c.cx) * (r.x - c.cx) + (r.y - c.cy) * (r.y - c.cy) AS d2
    FROM r JOIN c ON r.source_id IS NOT DISTINCT FROM c.source_id
)
SELECT c.source_id, count(*) AS readings, any_value(c.cx) AS x_mean, any_value(c.cy) AS y_mean, avg(d2) AS mean_d2, stddev_pop(d2) AS std_d2
FROM d JOIN c ON d.source_id IS NOT DISTINCT FROM c.source_id GROUP BY c.source_id
