SELECT run_id, task_id, CASE WHEN ended THEN 'no_start' ELSE 'open' END AS state,
       stage_id, attempt, executor_id, launch_ms
FROM task_events
WHERE task_id IS NOT NULL
QUALIFY count(DISTINCT ended) OVER (PARTITION BY run_id, task_id) = 1
    AND row_number() OVER (PARTITION BY run_id, task_id ORDER BY line_no) = 1
