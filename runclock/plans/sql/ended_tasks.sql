SELECT *, j -> '/Task Info' AS info, j -> '/Task Metrics' AS metrics
FROM task_events
WHERE ended AND task_id IS NOT NULL AND stage_id IS NOT NULL AND executor_id IS NOT NULL
  AND launch_ms IS NOT NULL AND finish_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, task_id ORDER BY line_no) = 1
