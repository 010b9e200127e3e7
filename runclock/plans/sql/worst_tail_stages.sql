SELECT algo,
       (row_number() OVER (
           PARTITION BY algo
           ORDER BY slowest.finish_ms - middle.finish_ms DESC, run_id, stage_id, attempt
       ))::INTEGER AS place,
       run_id, stage_id, attempt, slowest.phase, slowest.tasks, slowest.stage_ms AS duration_ms,
       slowest.finish_ms - middle.finish_ms AS tail_ms,
       slowest.task_id AS last_task_id, slowest.executor_id AS last_executor_id
FROM ranked_tasks slowest
JOIN ranked_tasks middle USING (run_id, stage_id, attempt)
JOIN runs USING (run_id)
WHERE slowest.mode = 'max' AND middle.mode = 'median'
QUALIFY place <= 10
