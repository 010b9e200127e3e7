-- The same with a row for every bucket of the algorithm; a bucket that a run lacks has value 0.
SELECT run_id, algo, nodes, start_ms, bucket, seconds, coalesce(seconds, 0) AS value
FROM (SELECT DISTINCT run_id, algo, nodes, start_ms FROM sized_breakdown)
JOIN (SELECT DISTINCT algo, bucket FROM sized_breakdown) USING (algo)
LEFT JOIN runtime_breakdown USING (run_id, bucket)
