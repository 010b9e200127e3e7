-- The gap that each driver label points at in each run, in range or not.
SELECT run_id, algo, bucket, stages,
       CASE WHEN gap_index < 0 THEN stages + 1 + gap_index ELSE gap_index END AS gap_index
FROM (SELECT DISTINCT run_id, stages FROM numbered_stages)
JOIN runs USING (run_id)
JOIN driver_labels USING (algo)
