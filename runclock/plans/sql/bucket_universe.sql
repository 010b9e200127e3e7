SELECT algo, bucket, count(*) AS runs FROM runtime_breakdown JOIN runs USING (run_id) GROUP BY ALL
