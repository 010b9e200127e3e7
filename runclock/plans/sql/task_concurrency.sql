SELECT run_id, running::BIGINT AS running_tasks, sum(ms)::BIGINT AS total_ms, min(at_ms) AS first_ms
FROM (
    SELECT run_id, at_ms, sum(sum(step)) OVER so_far AS running,
           lead(at_ms) OVER so_far - at_ms AS ms
    FROM (
        SELECT run_id, unnest([launch_ms, finish_ms]) AS at_ms, unnest([1, -1]) AS step
        FROM task_table WHERE finish_ms > launch_ms
    )
    GROUP BY run_id, at_ms
    WINDOW so_far AS (PARTITION BY run_id ORDER BY at_ms)
)
WHERE ms > 0
GROUP BY ALL
