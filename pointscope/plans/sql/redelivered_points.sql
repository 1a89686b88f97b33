-- Readings delivered more than once, with their first and last arrival.
SELECT point_id, count(*) AS rows, count(DISTINCT arrived_at) AS arrivals,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
    count(DISTINCT (source_id, recorded_at, x, y, z)) = 1 AS same_values
FROM points GROUP BY point_id HAVING count(*) > 1
