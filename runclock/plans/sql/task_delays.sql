SELECT run_id, task_id, stage_id, attempt, executor_id,
       duration_ms, start_delay_ms, scheduler_delay_ms, time_to_finish_ms, end_wait_ms
FROM counted_tasks
