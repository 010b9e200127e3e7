SELECT run_id,
       coalesce(sum(seconds) FILTER (part = 'driver'), 0) AS driver_s,
       coalesce(sum(seconds) FILTER (part = 'waiting'), 0) AS waiting_s,
       coalesce(sum(seconds) FILTER (part = 'overhead'), 0) AS overhead_s,
       coalesce(sum(seconds) FILTER (part = 'useful'), 0) AS useful_s,
       round(sum(seconds), 12) AS total_s,
       CASE WHEN total_s > 0 THEN useful_s / total_s END AS useful_share,
       first(bucket ORDER BY round(seconds, 12) DESC, bucket) AS top_bucket, max(seconds) AS top_s
FROM (
    SELECT *,
           CASE WHEN bucket = 'Driver Compute Time' THEN 'driver'
                WHEN bucket IN ('Task Start Delay', 'Time Waiting Until Stage End') THEN 'waiting'
                WHEN bucket IN ('Executor Deserialize Time', 'Scheduler Delay',
                                'Getting Result Time', 'Task Overhead Time') THEN 'overhead'
                ELSE 'useful' END AS part
    FROM runtime_breakdown
)
GROUP BY run_id
