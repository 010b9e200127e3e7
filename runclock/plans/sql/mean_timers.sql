-- The tracked timer of each stage's mean task.
SELECT run_id, stage_id, attempt, phase, avg(ns) / 1e9 AS seconds
FROM task_accumulable JOIN counted_tasks USING (run_id, task_id)
GROUP BY ALL
