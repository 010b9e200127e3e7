WITH judged AS (
    SELECT run_id, stage_id, attempt, bucket, ns,
           quantile_cont(ns, 0.25) OVER box AS q1,
           quantile_cont(ns, 0.5) OVER box AS q2,
           quantile_cont(ns, 0.75) OVER box AS q3,
           ns < q1 - 1.5 * (q3 - q1) OR ns > q3 + 1.5 * (q3 - q1) AS outlier
    FROM task_buckets JOIN stage_table USING (run_id, stage_id, attempt)
    WHERE bucket IN ('Time Waiting Until Stage End', 'Scheduler Delay', 'Task Start Delay',
                     'Executor Deserialize Time', phase)
    WINDOW box AS (PARTITION BY run_id, stage_id, attempt, bucket)
)
SELECT run_id, stage_id, attempt, bucket, count(*) AS tasks,
       least(min(ns) FILTER (NOT outlier), q1) / 1e9 AS low_s,
       q1 / 1e9 AS q1_s, q2 / 1e9 AS median_s, q3 / 1e9 AS q3_s,
       greatest(max(ns) FILTER (NOT outlier), q3) / 1e9 AS high_s,
       coalesce(list(ns ORDER BY ns) FILTER (outlier), []) AS outliers_ns
FROM judged
GROUP BY run_id, stage_id, attempt, bucket, q1, q2, q3
