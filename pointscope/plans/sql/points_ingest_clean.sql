-- First delivery of each reading whose x and y are finite.
WITH o AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY arrived_at) AS k FROM points)
SELECT point_id, source_id, recorded_at, arrived_at, x, y, z FROM o WHERE k = 1 AND isfinite(x) AND isfinite(y)
