SELECT run_id, task_id,
       TRY_CAST(info ->> '/Index' AS BIGINT) AS partition_index,
       TRY_CAST(metrics ->> '/Executor CPU Time' AS BIGINT) AS cpu_ns,
       TRY_CAST(metrics ->> '/Disk Bytes Spilled' AS BIGINT) AS spilled,
       TRY_CAST(metrics ->> '/Result Size' AS BIGINT) AS returned
FROM ended_tasks
