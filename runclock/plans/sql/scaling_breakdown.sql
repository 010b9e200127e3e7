SELECT run_id, bucket, algo, nodes,
       dense_rank() OVER (PARTITION BY algo ORDER BY nodes NULLS LAST, run_id) AS bar,
       position, seconds,
       coalesce(sum(seconds) OVER (PARTITION BY run_id ORDER BY position
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS bottom_s,
       bottom_s + seconds AS top_s
FROM runtime_breakdown JOIN runs USING (run_id) JOIN bucket_order USING (algo, bucket)
