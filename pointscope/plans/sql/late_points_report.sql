-- Per source and day taken: readings, late readings and the largest delay in seconds.
WITH o AS (
    SELECT point_id, source_id, recorded_at, arrived_at
    FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY arrived_at) AS k FROM points) WHERE k = 1
)
SELECT source_id, CAST(recorded_at AS DATE) AS day, count(*) AS readings,
    count(*) FILTER (WHERE (epoch_us(arrived_at) - epoch_us(recorded_at)) / 1e6 > 3600) AS late,
    max((epoch_us(arrived_at) - epoch_us(recorded_at)) / 1e6) AS max_delay_s
FROM o GROUP BY 1, 2
