SELECT selection_id, t.task_id, t.run_id, t.stage_id, t.attempt, t.executor_id,
       row_number() OVER (PARTITION BY selection_id ORDER BY start_delay_ms, t.task_id) AS position,
       start_delay_ms, time_to_finish_ms, b.ns AS bucket_ns
FROM task_selections s
JOIN task_delays t USING (run_id)
LEFT JOIN task_buckets b ON b.run_id = t.run_id AND b.task_id = t.task_id AND b.bucket = s.bucket
WHERE coalesce(s.stage_id = t.stage_id, true) AND coalesce(s.executor_id = t.executor_id, true)
  AND (s.bucket IS NULL OR b.bucket IS NOT NULL)
