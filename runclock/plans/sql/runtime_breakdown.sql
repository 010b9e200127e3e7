SELECT run_id, coalesce(folded, bucket) AS bucket, sum(seconds) AS seconds
FROM (SELECT * FROM sum_buckets UNION ALL SELECT * FROM driver_seconds)
LEFT JOIN folded_names USING (bucket)
GROUP BY ALL
