SELECT run_id, stage_id, attempt, executor_id, len(ids) AS tasks,
       unnest(['min', 'median', 'max']) AS mode,
       unnest([ids[1], ids[len(ids) // 2 + 1], ids[-1]]) AS task_id
FROM (
    SELECT run_id, stage_id, attempt, executor_id,
           list(task_id ORDER BY time_to_finish_ms, task_id) AS ids
    FROM counted_tasks
    GROUP BY ALL
)
