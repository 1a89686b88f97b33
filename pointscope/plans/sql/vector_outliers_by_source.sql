-- The 5-deviation rule over twelve scaled positions with sources as clusters.
WITH u AS (
    SELECT vec_id, source_id, features FROM vectors
    WHERE features IS NOT NULL AND len(features) = 12 AND len(list_filter(features, lambda e: e IS NULL OR NOT isfinite(e))) = 0
), p AS (
    SELECT vec_id, source_id, unnest(generate_series(1, 12)) AS i, unnest(features) AS v FROM u
), b AS (
    SELECT i, min(v) AS lo, max(v) AS hi FROM p GROUP BY i
), sc AS (
    SELECT p.vec_id, p.source_id, p.i, CASE WHEN b.hi = b.lo THEN 0.0 ELSE (p.v - b.lo) / (b.hi - b.lo) END AS v
    FROM p JOIN b USING (i)
), c AS (
    SELECT source_id, i, avg(v) AS cv FROM sc GROUP BY source_id, i
), d AS (
    SELECT sc.vec_id, sc.source_id, sum((sc.v - c.cv) * (sc.v - c.cv) ORDER BY sc.i) AS d2
    FROM sc JOIN c ON sc.source_id = c.source_id AND sc.i = c.i GROUP BY sc.vec_id, sc.source_id
), st AS (
    SELECT source_id, avg(d2) AS m, stddev_pop(d2) AS sd FROM d GROUP BY source_id
)
SELECT d.vec_id, d.source_id, d.d2, st.m + 5 * st.sd AS threshold,
    CASE WHEN d.d2 > st.m + 5 * st.sd AND st.sd > 1e-9 * st.m THEN 1 ELSE 0 END AS outlier
FROM d JOIN st USING (source_id)
