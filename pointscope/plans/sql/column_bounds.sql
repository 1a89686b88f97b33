-- Global finite minimum and maximum of x, y and z over all points rows.
SELECT
    min(CASE WHEN isfinite(x) THEN x END) AS x_min, max(CASE WHEN isfinite(x) THEN x END) AS x_max,
    min(CASE WHEN isfinite(y) THEN y END) AS y_min, max(CASE WHEN isfinite(y) THEN y END) AS y_max,
    min(CASE WHEN isfinite(z) THEN z END) AS z_min, max(CASE WHEN isfinite(z) THEN z END) AS z_max
FROM points
