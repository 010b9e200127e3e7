WITH spans AS (
    SELECT run_id, 0 AS gap_index, -1 AS after_stage_id, start_ms AS from_ms, submit_ms AS to_ms
    FROM numbered_stages LEFT JOIN app_bounds USING (run_id)
    WHERE number = 1
    UNION ALL
    SELECT run_id, number, stage_id, complete_ms,
           coalesce(lead(submit_ms) OVER (PARTITION BY run_id ORDER BY number), end_ms)
    FROM numbered_stages LEFT JOIN app_bounds USING (run_id)
)
SELECT spans.*, coalesce(min(bucket), 'Driver Compute Time') AS bucket
FROM spans LEFT JOIN label_targets USING (run_id, gap_index)
GROUP BY ALL
