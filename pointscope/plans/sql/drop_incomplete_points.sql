-- Points rows with no null column and no NaN coordinate.
SELECT point_id, source_id, recorded_at, arrived_at, x, y, z FROM points
WHERE point_id IS NOT NULL AND source_id IS NOT NULL AND recorded_at IS NOT NULL AND arrived_at IS NOT NULL
    AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)
