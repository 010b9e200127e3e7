-- The breakdowns of the finished runs with a known cluster size.
SELECT run_id, algo, nodes, start_ms, bucket, seconds
FROM runtime_breakdown JOIN run_summary USING (run_id)
WHERE nodes IS NOT NULL AND wall_s IS NOT NULL
