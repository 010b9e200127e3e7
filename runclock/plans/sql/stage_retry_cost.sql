WITH tried AS (
    SELECT *, attempt > min(attempt) OVER (PARTITION BY run_id, stage_id) AS retry
    FROM completed_stages
    LEFT JOIN (SELECT run_id, stage_id, attempt, count(*) AS tasks FROM task_table GROUP BY ALL)
        USING (run_id, stage_id, attempt)
), retried AS (
    SELECT run_id, stage_id, count(*) AS attempts, count(*) FILTER (failed) AS failed_attempts,
           (sum(duration_ms) FILTER (retry))::BIGINT AS retry_ms,
           coalesce(sum(tasks) FILTER (retry), 0)::BIGINT AS retry_tasks,
           min(submit_ms) AS from_ms, max(complete_ms) AS to_ms
    FROM tried
    GROUP BY ALL
    HAVING attempts > 1
)
SELECT * EXCLUDE (from_ms, to_ms), to_ms - from_ms AS span_ms,
       (SELECT count(DISTINCT executor_id) FROM executor_events e
        WHERE NOT added AND e.run_id = r.run_id AND time_ms BETWEEN from_ms AND to_ms)
           AS executors_lost
FROM retried r
