SELECT run_id, line_no, collected_at, j, event = 'SparkListenerTaskEnd' AS ended,
       TRY_CAST(j ->> '/Task Info/Task ID' AS BIGINT) AS task_id,
       TRY_CAST(j ->> '/Stage ID' AS BIGINT) AS stage_id,
       coalesce(TRY_CAST(j ->> '/Stage Attempt ID' AS INTEGER), 0) AS attempt,
       IF(json_type(j, '/Task Info/Executor ID') = 'VARCHAR',
          j ->> '/Task Info/Executor ID', NULL) AS executor_id,
       TRY_CAST(j ->> '/Task Info/Launch Time' AS BIGINT) AS launch_ms,
       TRY_CAST(j ->> '/Task Info/Finish Time' AS BIGINT) AS finish_ms
FROM judged_lines
WHERE event IN ('SparkListenerTaskStart', 'SparkListenerTaskEnd')
