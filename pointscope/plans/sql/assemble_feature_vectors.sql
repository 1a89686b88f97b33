-- Each reading's [x, y, z], skipping readings with a null or NaN coordinate.
WITH o AS (SELECT point_id, x, y, z FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY arrived_at) AS k FROM points) WHERE k = 1)
SELECT point_id, [x, y, z] AS features FROM o
WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)
