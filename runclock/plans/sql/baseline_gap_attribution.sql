SELECT run_id, platform, sum(p.spark_s) AS spark_s, sum(p.baseline_s) AS baseline_s,
       coalesce(sum(p.spark_s - p.baseline_s), 0) AS shared_gap_s,
       coalesce(sum(p.spark_s) FILTER (p.baseline_s IS NULL), 0) AS spark_only_s,
       coalesce(sum(p.baseline_s) FILTER (p.spark_s IS NULL), 0) AS baseline_only_s,
       CASE WHEN sum(p.baseline_s) > 0 THEN sum(p.spark_s) / sum(p.baseline_s) END AS slowdown
FROM paired_buckets p
GROUP BY ALL
