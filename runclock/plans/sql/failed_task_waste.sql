SELECT run_id, CASE WHEN failed THEN 'failed' ELSE 'killed' END AS outcome,
       coalesce(reason, 'unknown') AS reason, count(*) AS tasks,
       count(*) FILTER (speculative) AS speculative_tasks, count(DISTINCT executor_id) AS executors,
       sum(ms)::BIGINT AS wasted_ms, sum(ms) / nullif(max(all_ms), 0) AS share
FROM (
    SELECT *, greatest(finish_ms - launch_ms, 0) AS ms, sum(ms) OVER (PARTITION BY run_id) AS all_ms
    FROM task_table
)
WHERE failed OR killed
GROUP BY ALL
