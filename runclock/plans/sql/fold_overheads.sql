SELECT run_id, coalesce(folded, bucket) AS bucket, sum(seconds) AS seconds
FROM sum_buckets LEFT JOIN folded_names USING (bucket)
GROUP BY ALL
