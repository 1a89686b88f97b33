-- Per source: readings and readings with null, NaN or infinite coordinates.
WITH o AS (
    SELECT point_id, source_id, x, y, z
    FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY arrived_at) AS k FROM points) WHERE k = 1
)
SELECT source_id, count(*) AS readings,
    count(*) FILTER (WHERE x IS NULL) AS x_null, count(*) FILTER (WHERE isnan(x)) AS x_nan, count(*) FILTER (WHERE isinf(x)) AS x_inf,
    count(*) FILTER (WHERE y IS NULL) AS y_null, count(*) FILTER (WHERE isnan(y)) AS y_nan, count(*) FILTER (WHERE isinf(y)) AS y_inf,
    count(*) FILTER (WHERE z IS NULL) AS z_null, count(*) FILTER (WHERE isnan(z)) AS z_nan, count(*) FILTER (WHERE isinf(z)) AS z_inf
FROM o GROUP BY source_id
