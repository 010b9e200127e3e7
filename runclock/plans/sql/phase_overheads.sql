WITH weighted AS (
    SELECT *, run_ms - coalesce(fetch_wait_ms, 0) - coalesce(shuffle_write_ns, 0) / 1e6 AS compute_ms
    FROM counted_tasks JOIN task_counts USING (run_id, stage_id, attempt) JOIN runs USING (run_id)
)
SELECT algo, phase, count(DISTINCT (run_id, stage_id, attempt)) AS stages,
       round(sum(stage_ms / tasks)) / 1e3 AS stage_s,
       sum(compute_ms / tasks) / 1e3 AS compute_s,
       sum(start_delay_ms / tasks) / 1e3 AS start_delay_s,
       sum((duration_ms - compute_ms) / tasks) / 1e3 AS overhead_s,
       sum(end_wait_ms / tasks) / 1e3 AS end_wait_s,
       CASE WHEN stage_s > 0 THEN compute_s / stage_s END AS compute_share
FROM weighted
GROUP BY algo, phase
