WITH firsts AS (
    SELECT * FROM executor_events
    WHERE executor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, executor_id, added ORDER BY line_no) = 1
), stretches AS (
    SELECT run_id, executor_id, sum(sum(step)) OVER so_far AS running,
           lead(at_ms) OVER so_far - at_ms AS ms
    FROM (
        SELECT run_id, executor_id, unnest([launch_ms, finish_ms]) AS at_ms, unnest([1, -1]) AS step
        FROM task_table WHERE finish_ms > launch_ms
    )
    GROUP BY run_id, executor_id, at_ms
    WINDOW so_far AS (PARTITION BY run_id, executor_id ORDER BY at_ms)
), worked AS (
    SELECT run_id, executor_id, sum(running * ms) AS total, sum(ms) FILTER (running > 0) AS busy
    FROM stretches GROUP BY ALL
)
SELECT run_id, executor_id, a.cores,
       CASE WHEN r.line_no IS NULL THEN end_ms ELSE r.time_ms END - a.time_ms AS alive_ms,
       coalesce(ended, 0) AS tasks, coalesce(total, 0)::BIGINT AS task_ms,
       coalesce(busy, 0)::BIGINT AS busy_ms,
       CASE WHEN a.cores > 0 AND alive_ms > 0 THEN task_ms / (a.cores * alive_ms) END AS utilization
FROM (FROM firsts WHERE added) a
FULL JOIN (SELECT run_id, executor_id, count(*) AS ended FROM task_table GROUP BY ALL)
    USING (run_id, executor_id)
LEFT JOIN (FROM firsts WHERE NOT added) r USING (run_id, executor_id)
LEFT JOIN worked USING (run_id, executor_id)
LEFT JOIN app_bounds USING (run_id)
