-- Each position of the usable vectors min-max scaled.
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
)
SELECT vec_id, list(v ORDER BY i) AS scaled FROM sc GROUP BY vec_id
