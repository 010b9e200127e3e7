SELECT run_id, CASE WHEN end_ms IS NULL THEN 'open' ELSE 'finished' END AS status, start_ms, end_ms,
       (SELECT count(*) FROM completed_stages s WHERE s.run_id = r.run_id) AS stages_done,
       (SELECT count(DISTINCT (stage_id, attempt))
        FROM stage_events s ANTI JOIN completed_stages USING (run_id, stage_id, attempt)
        WHERE NOT completed AND stage_id IS NOT NULL AND s.run_id = r.run_id) AS stages_open,
       (SELECT count(DISTINCT executor_id)
        FROM executor_events e
        ANTI JOIN (FROM executor_events WHERE NOT added) USING (run_id, executor_id)
        WHERE e.run_id = r.run_id) AS live_executors,
       last_line_no
FROM logged_runs r LEFT JOIN app_bounds USING (run_id)
