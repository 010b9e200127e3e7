SELECT run_id, bucket, sum(seconds) AS seconds
FROM (
    SELECT * FROM sum_buckets
    UNION ALL SELECT * FROM driver_seconds
    UNION ALL SELECT run_id, phase, -seconds FROM mean_timers
)
GROUP BY ALL
