SELECT run_id, bucket,
       sum(min_s) AS min_s, sum(median_s) AS median_s, sum(mean_s) AS mean_s, sum(max_s) AS max_s
FROM (
    SELECT run_id, bucket, min_s, median_s, mean_s, max_s FROM bucket_stats_per_stage
    UNION ALL
    SELECT run_id, bucket, seconds, seconds, seconds, seconds FROM driver_seconds
)
GROUP BY ALL
