SELECT *, duration_ms > 1.5 * typical_ms AS straggler
FROM counted_tasks
JOIN (
    SELECT run_id, stage_id, attempt, tasks, task_id AS typical_id, duration_ms AS typical_ms
    FROM counted_tasks JOIN task_counts USING (run_id, stage_id, attempt)
    QUALIFY tasks // 2 + 1 = row_number() OVER (
        PARTITION BY run_id, stage_id, attempt ORDER BY duration_ms, task_id)
) USING (run_id, stage_id, attempt)
