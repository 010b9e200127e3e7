SELECT run_id, warmth, count(*) AS tasks, sum(deserialize_ms)::BIGINT AS total_ms,
       avg(deserialize_ms) AS mean_ms, max(deserialize_ms) AS max_ms
FROM (
    SELECT *,
           CASE WHEN row_number() OVER (PARTITION BY run_id, executor_id
                                        ORDER BY launch_ms, task_id) = 1 THEN 'first_in_run'
                WHEN row_number() OVER (PARTITION BY run_id, executor_id, stage_id, attempt
                                        ORDER BY launch_ms, task_id) = 1 THEN 'first_in_stage'
                ELSE 'warm' END AS warmth
    FROM counted_tasks
)
GROUP BY ALL
