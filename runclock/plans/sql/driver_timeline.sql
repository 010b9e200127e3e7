SELECT run_id, step, kind, stage_id, attempt, label,
       from_ms - start_ms AS from_ms, to_ms - start_ms AS to_ms
FROM (
    SELECT run_id, 2 * number - 1 AS step, 'stage' AS kind, stage_id, attempt,
           stage_name AS label, submit_ms AS from_ms, complete_ms AS to_ms
    FROM numbered_stages
    UNION ALL
    SELECT run_id, 2 * gap_index, 'driver', NULL, NULL, bucket, from_ms, to_ms FROM gap_spans
) JOIN app_bounds USING (run_id)
WHERE start_ms IS NOT NULL
