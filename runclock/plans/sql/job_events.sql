SELECT run_id, event = 'SparkListenerJobEnd' AS ended,
       TRY_CAST(j ->> '/Job ID' AS BIGINT) AS job_id,
       TRY_CAST(IF(ended, j ->> '/Completion Time', j ->> '/Submission Time') AS BIGINT) AS time_ms,
       [TRY_CAST(id AS BIGINT) FOR id IN json_extract(j -> '/Stage IDs', '$[*]')
        IF json_type(id) LIKE '%BIGINT'] AS stage_ids,
       IF(json_type(j, '/Job Result/Result') = 'VARCHAR',
          j ->> '/Job Result/Result', NULL) AS result
FROM judged_lines
WHERE event IN ('SparkListenerJobStart', 'SparkListenerJobEnd')
  AND job_id IS NOT NULL AND time_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, ended, job_id ORDER BY line_no) = 1
