WITH parts AS (
    UNPIVOT (
        SELECT run_id, task_id,
               start_delay_ms * 1000000 AS "Task Start Delay",
               scheduler_delay_ms * 1000000 AS "Scheduler Delay",
               end_wait_ms * 1000000 AS "Time Waiting Until Stage End",
               deserialize_ms * 1000000 AS "Executor Deserialize Time",
               serialize_ms * 1000000 AS "Result Serialization Time",
               fetch_wait_ms * 1000000 AS "Fetch Wait Time",
               shuffle_write_ns AS "Shuffle Write Time",
               getting_result_ms * 1000000 AS "Getting Result Time"
        FROM counted_tasks
    ) ON COLUMNS(* EXCLUDE (run_id, task_id)) INTO NAME bucket VALUE ns
)
SELECT run_id, task_id, bucket, stage_id, attempt, executor_id, sum(ns)::BIGINT AS ns
FROM (
    SELECT * FROM parts
    UNION ALL SELECT * FROM task_compute_time
    UNION ALL SELECT run_id, task_id, bucket, ns FROM task_accumulable
) JOIN counted_tasks USING (run_id, task_id)
GROUP BY ALL
