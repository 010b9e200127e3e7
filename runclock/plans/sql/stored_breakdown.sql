SELECT run_id, bucket, seconds, last_load
FROM runtime_breakdown
JOIN (SELECT run_id, strftime(max(collected_at), '%Y-%m') AS last_load FROM log_lines GROUP BY ALL)
    USING (run_id)
