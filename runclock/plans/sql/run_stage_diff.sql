WITH pairs AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY algo ORDER BY start_ms, run_id) AS previous_run_id
    FROM run_summary
    WHERE algo IS NOT NULL AND stages > 0 AND start_ms IS NOT NULL
    QUALIFY previous_run_id IS NOT NULL
), numbered AS (
    SELECT run_id AS owner, call_site, duration_ms,
           (row_number() OVER (
               PARTITION BY run_id, call_site ORDER BY stage_id, attempt))::INTEGER AS occurrence
    FROM completed_stages
)
SELECT run_id, call_site, occurrence, previous_run_id, own.duration_ms,
       earlier.duration_ms AS previous_ms,
       coalesce(own.duration_ms, 0) - coalesce(earlier.duration_ms, 0) AS change_ms
FROM (FROM pairs JOIN numbered ON owner = run_id) own
FULL JOIN (FROM pairs JOIN numbered ON owner = previous_run_id) earlier
    USING (run_id, previous_run_id, call_site, occurrence)
