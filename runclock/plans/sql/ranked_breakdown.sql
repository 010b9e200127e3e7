SELECT run_id, mode, coalesce(folded, bucket) AS bucket, sum(seconds) AS seconds
FROM (
    SELECT run_id, mode, bucket, ns / 1e9 AS seconds FROM ranked_task_per_stage
    UNION ALL
    SELECT run_id, unnest(['min', 'median', 'max']), bucket, seconds FROM driver_seconds
) LEFT JOIN folded_names USING (bucket)
GROUP BY ALL
