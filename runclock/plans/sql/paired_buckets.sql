-- Every bucket of either side, for each run and platform with timings at the run's size.
WITH pairs AS (
    SELECT DISTINCT run_id, platform, algo, nodes
    FROM runtime_breakdown JOIN runs USING (run_id) JOIN usable_baseline USING (algo, nodes)
)
SELECT *
FROM (SELECT pairs.*, bucket, seconds AS spark_s FROM pairs JOIN runtime_breakdown USING (run_id))
FULL JOIN (
    SELECT pairs.*, bucket, seconds AS baseline_s
    FROM pairs JOIN usable_baseline USING (platform, algo, nodes)
) USING (run_id, platform, algo, nodes, bucket)
