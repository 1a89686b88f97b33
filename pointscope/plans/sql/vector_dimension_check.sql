-- Unusable vectors with their first problem.
WITH v AS (
    SELECT vec_id, source_id,
        CASE
            WHEN features IS NULL THEN 'null'
            WHEN len(features) = 0 THEN 'empty'
            WHEN len(features) <> 12 THEN 'length'
            WHEN len(list_filter(features, lambda e: e IS NULL)) > 0 THEN 'null_element'
            WHEN len(list_filter(features, lambda e: isnan(e))) > 0 THEN 'nan_element'
            WHEN len(list_filter(features, lambda e: isinf(e))) > 0 THEN 'infinite_element'
        END AS issue
    FROM vectors
)
SELECT vec_id, source_id, issue FROM v WHERE issue IS NOT NULL
