SELECT run_id,
       arg_min(time_ms, line_no) FILTER (event = 'SparkListenerApplicationStart') AS start_ms,
       arg_min(time_ms, line_no) FILTER (event = 'SparkListenerApplicationEnd') AS end_ms
FROM (SELECT *, TRY_CAST(j ->> '/Timestamp' AS BIGINT) AS time_ms FROM judged_lines)
WHERE event IN ('SparkListenerApplicationStart', 'SparkListenerApplicationEnd')
  AND time_ms IS NOT NULL
GROUP BY run_id
