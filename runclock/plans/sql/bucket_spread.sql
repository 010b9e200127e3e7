SELECT run_id, stage_id, attempt, bucket, count(*) AS tasks, avg(ns) / 1e9 AS mean_s,
       stddev_pop(ns) / 1e9 AS stddev_s, sqrt(var_pop(ns) * count(*)) / count(*) / 1e9 AS stderr_s
FROM task_buckets
GROUP BY ALL
