SELECT run_id, platform, bucket, algo, nodes,
       (row_number() OVER (
           PARTITION BY run_id, platform ORDER BY baseline_s IS NULL, bucket))::INTEGER AS position,
       spark_s, baseline_s, CASE WHEN baseline_s > 0 THEN spark_s / baseline_s END AS ratio
FROM paired_buckets
WHERE spark_s IS NOT NULL
