SELECT run_id, executor_id, min(launch_ms) AS from_ms, max(finish_ms) AS to_ms, count(*) AS tasks,
       sum(finish_ms - launch_ms)::BIGINT AS task_ms
FROM (
    SELECT *, count(*) FILTER (launch_ms > reach_ms + 1000) OVER (
        PARTITION BY run_id, executor_id ORDER BY launch_ms, task_id) AS session
    FROM (
        SELECT *, max(finish_ms) OVER (
            PARTITION BY run_id, executor_id ORDER BY launch_ms, task_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach_ms
        FROM task_table
        WHERE finish_ms >= launch_ms
    )
)
GROUP BY run_id, executor_id, session
