SELECT run_id, executors, sum(delay_ms)::BIGINT AS sum_ms, max(delay_ms) AS max_ms,
       list(delay_ms ORDER BY stage_id, attempt) AS delays_ms
FROM (
    SELECT run_id, stage_id, attempt, max(start_delay_ms) AS delay_ms FROM task_delays GROUP BY ALL
) JOIN executor_count USING (run_id)
GROUP BY ALL
