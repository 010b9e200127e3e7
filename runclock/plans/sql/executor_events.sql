SELECT run_id, line_no, event = 'SparkListenerExecutorAdded' AS added,
       TRY_CAST(j ->> '/Timestamp' AS BIGINT) AS time_ms,
       IF(json_type(j, '/Executor ID') = 'VARCHAR',
          j ->> '/Executor ID', NULL) AS executor_id,
       TRY_CAST(j ->> '/Executor Info/Total Cores' AS INTEGER) AS cores,
       IF(json_type(j, '/Executor Info/Host') = 'VARCHAR',
          j ->> '/Executor Info/Host', NULL) AS host
FROM judged_lines
WHERE event IN ('SparkListenerExecutorAdded', 'SparkListenerExecutorRemoved')
