-- Files that landed more than once, and whether every delivery carried the same lines.
WITH dl AS (
    SELECT file_name, received_at, count(*) AS n FROM point_lines GROUP BY file_name, received_at
), f AS (
    SELECT file_name, count(*) AS deliveries, min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM dl GROUP BY file_name HAVING count(*) > 1
), fl AS (
    SELECT l.file_name, l.line_no, l.line FROM point_lines AS l JOIN f ON l.file_name = f.file_name AND l.received_at = f.first_received_at
), m AS (
    SELECT l.file_name, l.received_at, count(fl.line_no) AS matched, count(*) AS n
    FROM point_lines AS l JOIN f USING (file_name)
    LEFT JOIN fl ON fl.file_name = l.file_name AND fl.line_no = l.line_no AND fl.line = l.line
    GROUP BY l.file_name, l.received_at
), k AS (SELECT file_name, count(*) AS n_first FROM fl GROUP BY file_name)
SELECT f.file_name, f.deliveries, f.first_received_at, f.last_received_at,
    bool_and(m.n = k.n_first AND m.matched = k.n_first) AS same_content
FROM f JOIN m USING (file_name) JOIN k USING (file_name)
GROUP BY f.file_name, f.deliveries, f.first_received_at, f.last_received_at
