SELECT run_id, task_id, stage_id, attempt, executor_id,
       row_number() OVER (PARTITION BY run_id, stage_id, attempt, executor_id
                          ORDER BY start_delay_ms, task_id) AS position,
       start_delay_ms
FROM task_delays
