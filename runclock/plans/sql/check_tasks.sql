WITH judged AS (
    SELECT t.run_id, t.task_id, s.mapped,
           CASE WHEN t.failed THEN 'failed'
                WHEN t.deserialize_ms + t.run_ms + t.serialize_ms IS NULL THEN 'no_metrics'
                WHEN s.run_id IS NULL THEN 'no_stage'
                WHEN s.excluded THEN 'excluded'
                ELSE 'counted' END AS fate,
           lowest < 0 AS is_negative, a.ns > t.run_ms * 1000000 AS is_over,
           start_delay_ms + c.duration_ms != time_to_finish_ms
           OR time_to_finish_ms + end_wait_ms != stage_ms
           OR start_delay_ms + c.deserialize_ms + scheduler_delay_ms + c.run_ms + c.serialize_ms
              + coalesce(c.getting_result_ms, 0) != time_to_finish_ms AS is_broken
    FROM task_table t
    LEFT JOIN stage_table s USING (run_id, stage_id, attempt)
    LEFT JOIN counted_tasks c USING (run_id, task_id)
    LEFT JOIN task_accumulable a USING (run_id, task_id)
    LEFT JOIN (SELECT run_id, task_id, min(ns) AS lowest FROM task_buckets GROUP BY ALL)
           USING (run_id, task_id)
)
SELECT *, has_bounds AND no_metrics + no_stage + unmapped + broken = 0 AS ok
FROM (
    SELECT run_id, count(task_id) AS tasks,
           count(*) FILTER (fate = 'failed') AS failed,
           count(*) FILTER (fate = 'no_metrics') AS no_metrics,
           count(*) FILTER (fate = 'no_stage') AS no_stage,
           count(*) FILTER (fate = 'excluded') AS excluded,
           count(*) FILTER (fate = 'counted') AS counted,
           count(*) FILTER (is_negative) AS negative,
           count(*) FILTER (is_over) AS timer_over,
           count(*) FILTER (fate = 'counted' AND NOT mapped) AS unmapped,
           count(*) FILTER (is_broken) AS broken,
           wall_s IS NOT NULL AS has_bounds
    FROM run_summary LEFT JOIN judged USING (run_id)
    GROUP BY ALL
)
