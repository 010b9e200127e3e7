SELECT run_id, bucket, seconds
FROM runtime_breakdown JOIN app_bounds USING (run_id)
WHERE end_ms IS NOT NULL
