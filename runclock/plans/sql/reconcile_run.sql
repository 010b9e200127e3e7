WITH totals AS (
    SELECT run_id, 'mean' AS mode, sum(seconds) AS total_s FROM runtime_breakdown GROUP BY ALL
    UNION ALL
    SELECT run_id, mode, sum(seconds) FROM ranked_breakdown GROUP BY ALL
), timers AS (
    SELECT run_id, 'mean' AS mode, sum(seconds) AS timer_s FROM mean_timers GROUP BY ALL
    UNION ALL
    SELECT run_id, mode, sum(ns) / 1e9
    FROM ranked_tasks JOIN task_accumulable USING (run_id, task_id) GROUP BY ALL
), empty AS (
    SELECT run_id, sum(duration_ms) AS empty_ms
    FROM stage_table ANTI JOIN task_counts USING (run_id, stage_id, attempt) GROUP BY ALL
), overlapping AS (
    SELECT run_id, count(*) FILTER (gap_ms < 0) AS negative_gaps FROM driver_gaps GROUP BY ALL
)
SELECT run_id, mode, end_ms - start_ms AS wall_ms, total_s, coalesce(timer_s, 0) AS accumulable_s,
       coalesce(empty_ms, 0)::BIGINT AS unprofiled_ms,
       round(wall_ms - total_s * 1e3 + accumulable_s * 1e3 - unprofiled_ms)::BIGINT AS residual_ms,
       negative_gaps, coalesce(abs(residual_ms) < 100, false) AS ok
FROM totals
LEFT JOIN timers USING (run_id, mode)
LEFT JOIN empty USING (run_id)
LEFT JOIN overlapping USING (run_id)
LEFT JOIN app_bounds USING (run_id)
