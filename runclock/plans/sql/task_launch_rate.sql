SELECT run_id, stage_id, attempt, count(*) AS tasks, count(*) FILTER (wave) AS wave_tasks,
       max(launch_ms) FILTER (wave) - min(launch_ms) FILTER (wave) AS ramp_ms,
       CASE WHEN ramp_ms > 0 THEN (wave_tasks - 1) / (ramp_ms / 1e3) END AS tasks_per_s,
       avg(start_delay_ms) FILTER (wave) AS wave_delay_ms,
       avg(start_delay_ms) FILTER (NOT wave) AS queued_delay_ms
FROM (
    SELECT *, launch_ms < min(finish_ms) OVER (PARTITION BY run_id, stage_id, attempt) AS wave
    FROM counted_tasks
)
GROUP BY run_id, stage_id, attempt
