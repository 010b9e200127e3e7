SELECT run_id, task_id, phase,
       (run_ms - coalesce(fetch_wait_ms, 0)) * 1000000 - coalesce(shuffle_write_ns, 0) AS compute_ns
FROM counted_tasks
