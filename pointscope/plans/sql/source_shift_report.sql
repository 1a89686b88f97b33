-- Largest gap between each source's cumulative distributions before and from April on.
WITH r AS (
    SELECT source_id, recorded_at >= TIMESTAMP '2026-04-01' AS later, x + 0.0 AS x, y + 0.0 AS y
    FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY arrived_at) AS k FROM points)
    WHERE k = 1 AND isfinite(x) AND isfinite(y)
), v AS (
    SELECT source_id, later, 'x' AS axis, x AS value FROM r UNION ALL SELECT source_id, later, 'y', y FROM r
), n AS (
    SELECT source_id, count(*) FILTER (WHERE NOT later) AS old, count(*) FILTER (WHERE later) AS new FROM r GROUP BY source_id
), c AS (
    SELECT DISTINCT source_id, axis, value,
        count(*) FILTER (WHERE NOT later) OVER w AS old, count(*) FILTER (WHERE later) OVER w AS new
    FROM v WINDOW w AS (PARTITION BY source_id, axis ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), g AS (
    SELECT c.source_id, axis, max(abs(c.old / nullif(n.old, 0) - c.new / nullif(n.new, 0))) AS gap
    FROM c JOIN n ON c.source_id IS NOT DISTINCT FROM n.source_id GROUP BY c.source_id, axis
)
SELECT n.source_id, n.old AS readings_before, n.new AS readings_after, gx.gap AS x_shift, gy.gap AS y_shift
FROM n JOIN g AS gx ON gx.source_id IS NOT DISTINCT FROM n.source_id AND gx.axis = 'x'
JOIN g AS gy ON gy.source_id IS NOT DISTINCT FROM n.source_id AND gy.axis = 'y'
