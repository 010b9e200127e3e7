WITH figures AS (
    SELECT run_id, 'run_summary' AS report, wall_s AS seconds FROM run_summary
    UNION ALL SELECT run_id, 'runtime_breakdown', seconds FROM runtime_breakdown
    UNION ALL SELECT run_id, 'bucket_stats_summary', max_s FROM bucket_stats_summary
    UNION ALL SELECT run_id, 'bucket_box_stats', q3_s FROM bucket_box_stats
    UNION ALL SELECT run_id, 'driver_timeline', (to_ms - from_ms) / 1e3 FROM driver_timeline
    UNION ALL SELECT run_id, 'executor_timeline', (end_ns - start_ns) / 1e9 FROM executor_timeline
    UNION ALL SELECT run_id, 'task_timeline', (end_ns - start_ns) / 1e9 FROM task_timeline
), wanted AS (
    SELECT DISTINCT run_id,
           unnest(['run_summary', 'runtime_breakdown', 'bucket_stats_summary', 'bucket_box_stats',
                   'driver_timeline', 'executor_timeline', 'task_timeline']) AS report
    FROM task_selections
)
SELECT run_id, report, algo, nodes, last_line_no IS NOT NULL AS has_log,
       count(f.run_id) AS report_rows, sum(seconds) AS total_s
FROM wanted
LEFT JOIN runs USING (run_id)
LEFT JOIN logged_runs USING (run_id)
LEFT JOIN figures f USING (run_id, report)
GROUP BY ALL
