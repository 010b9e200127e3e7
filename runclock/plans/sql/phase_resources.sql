SELECT algo, phase, count(*) AS tasks, sum(run_ms) / 1e3 AS run_s,
       sum(cpu_ns) / 1e6 / nullif(greatest(sum(run_ms) FILTER (cpu_ns IS NOT NULL), 0), 0)
           AS cpu_share,
       coalesce(sum(gc_ms), 0) / nullif(greatest(sum(run_ms), 0), 0) AS gc_share,
       count(*) FILTER (spilled > 0) AS spilling_tasks,
       coalesce(sum(spilled), 0)::BIGINT AS spilled_bytes,
       coalesce(sum(returned), 0)::BIGINT AS result_bytes
FROM counted_tasks JOIN task_details USING (run_id, task_id) JOIN runs USING (run_id)
GROUP BY algo, phase
