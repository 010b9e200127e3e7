SELECT * EXCLUDE (place, wanted)
FROM (
    SELECT *, unnest(['min', 'median', 'max']) AS mode, unnest([1, tasks // 2 + 1, tasks]) AS wanted
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY run_id, stage_id, attempt ORDER BY time_to_finish_ms, task_id) AS place
        FROM counted_tasks JOIN task_counts USING (run_id, stage_id, attempt)
    )
)
WHERE place = wanted
