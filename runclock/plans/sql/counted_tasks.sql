SELECT t.*, s.phase, s.mapped, s.submit_ms, s.duration_ms AS stage_ms,
       finish_ms - launch_ms AS duration_ms,
       launch_ms - submit_ms AS start_delay_ms,
       finish_ms - launch_ms
           - (run_ms + deserialize_ms + serialize_ms + coalesce(getting_result_ms, 0))
           AS scheduler_delay_ms,
       finish_ms - submit_ms AS time_to_finish_ms,
       complete_ms - finish_ms AS end_wait_ms
FROM task_table t JOIN stage_table s USING (run_id, stage_id, attempt)
WHERE NOT t.failed AND NOT s.excluded AND deserialize_ms + run_ms + serialize_ms IS NOT NULL
