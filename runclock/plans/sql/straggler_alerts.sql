SELECT run_id, stage_id, attempt, tasks, count(*) FILTER (straggler) AS stragglers, typical_ms,
       last(task_id ORDER BY duration_ms, task_id) AS worst_task_id,
       last(executor_id ORDER BY duration_ms, task_id) AS worst_executor_id,
       max(duration_ms) AS worst_ms
FROM tasks_against_typical
GROUP BY ALL
HAVING stragglers > 0
