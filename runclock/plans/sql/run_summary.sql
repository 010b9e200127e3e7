WITH staged AS (
    SELECT run_id, count(*) AS stages, sum(duration_ms) FILTER (excluded) AS excluded_ms
    FROM stage_table GROUP BY run_id
), gapped AS (
    SELECT run_id, sum(gap_ms) AS all_ms,
           arg_min(gap_ms, gap_index) + arg_max(gap_ms, gap_index) AS outer_ms
    FROM driver_gaps GROUP BY run_id
)
SELECT run_id, algo, nodes, start_ms, end_ms, executors, coalesce(stages, 0) AS stages,
       (SELECT count(*) FROM counted_tasks t WHERE t.run_id = e.run_id) AS tasks,
       (end_ms - start_ms) / 1e3 AS wall_s,
       (end_ms - start_ms - coalesce(excluded_ms, 0)) / 1e3 AS net_s,
       net_s + outer_ms / 1e3 AS padded_s,
       CASE WHEN wall_s IS NOT NULL THEN all_ms / 1e3 END AS driver_s
FROM executor_count e
LEFT JOIN runs USING (run_id)
LEFT JOIN app_bounds USING (run_id)
LEFT JOIN staged USING (run_id)
LEFT JOIN gapped USING (run_id)
